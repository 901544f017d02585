-- uses: sitemap_locs
WITH RECURSIVE reached (sitemap_url, depth) USING KEY (sitemap_url) AS (
    SELECT sitemap_url, 0 FROM sitemap_documents WHERE is_entry
    UNION ALL
    SELECT DISTINCT loc, depth + 1 FROM reached JOIN sitemap_locs USING (sitemap_url)
    WHERE kind = 'sitemapindex' AND loc NOT IN (SELECT sitemap_url FROM recurring.reached)
)
SELECT loc AS url, min(depth) AS depth, count(DISTINCT sitemap_url) AS sitemap_count
FROM reached JOIN sitemap_locs USING (sitemap_url)
WHERE kind = 'urlset'
GROUP BY loc
