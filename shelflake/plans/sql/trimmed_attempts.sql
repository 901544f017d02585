-- Each attempt once, with its body trimmed and judged.
SELECT *, coalesce(json_valid(body), false) AS is_valid
FROM (SELECT DISTINCT * REPLACE (trim(body, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS body)
      FROM fetch_attempts)
