-- uses: sitemap_locs
WITH fetched AS (
    SELECT sitemap_url, is_entry,
           CASE WHEN content IS NULL OR NOT regexp_matches(content, '\S') THEN 'empty'
                WHEN regexp_extract(content, '<([^?!\s>][^\s>/]*)[\s>/]', 1) NOT IN ('urlset', 'sitemapindex')
                    THEN 'foreign'
                WHEN regexp_matches(content, '</(urlset|sitemapindex)>|<(urlset|sitemapindex)[^<>]*/>') THEN 'ok'
                ELSE 'cut_off' END AS status,
           (SELECT count(*) FROM sitemap_locs AS l WHERE l.sitemap_url = d.sitemap_url)::INT AS loc_count
    FROM sitemap_documents AS d
), named AS (
    SELECT loc AS sitemap_url, count(DISTINCT l.sitemap_url) AS index_count
    FROM sitemap_locs AS l WHERE kind = 'sitemapindex' GROUP BY loc
)
SELECT sitemap_url, coalesce(is_entry, false) AS is_entry, coalesce(status, 'not_fetched') AS status, loc_count,
       coalesce(index_count, 0) AS index_count
FROM fetched FULL JOIN named USING (sitemap_url)
