-- Covers the predefined entities. Comments, CDATA and numeric escapes have tests of their own.
WITH rooted AS (
    SELECT sitemap_url, content, regexp_extract(content, '<([^?!\s>][^\s>]*)', 1) AS kind
    FROM sitemap_documents
), entries AS (
    SELECT sitemap_url, kind,
           CASE kind WHEN 'urlset' THEN regexp_extract_all(content, '(?s)<url>(.*?)(</url>|$)', 1)
                     WHEN 'sitemapindex' THEN regexp_extract_all(content, '(?s)<sitemap>(.*?)(</sitemap>|$)', 1)
           END AS items
    FROM rooted
), listed AS (
    SELECT sitemap_url, kind, unnest(locs) AS written, generate_subscripts(locs, 1) AS position
    FROM (SELECT *, flatten([regexp_extract_all(item, '<loc>\s*([^<]*?)\s*</loc>', 1) FOR item IN items]) AS locs
          FROM entries)
)
SELECT sitemap_url, row_number() OVER (PARTITION BY sitemap_url ORDER BY position)::INT AS loc_no, kind,
       written.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&apos;', '''')
              .replace('&amp;', '&') AS loc
FROM listed
WHERE written != ''
