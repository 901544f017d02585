-- uses: sitemap_locs
WITH entry_locs AS (
    SELECT loc, ends_with(first(loc) OVER (PARTITION BY sitemap_url ORDER BY loc_no), '.xml') AS names_sitemaps
    FROM sitemap_locs JOIN sitemap_documents USING (sitemap_url)
    WHERE is_entry
)
SELECT loc AS url, count(*) AS times_listed
FROM (SELECT loc FROM entry_locs WHERE NOT names_sitemaps
      UNION ALL
      SELECT child.loc FROM entry_locs JOIN sitemap_locs AS child ON child.sitemap_url = entry_locs.loc
      WHERE names_sitemaps)
GROUP BY loc
