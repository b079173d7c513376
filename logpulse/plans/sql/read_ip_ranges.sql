WITH ranges AS (
    SELECT DISTINCT TRY_CAST(ip_from AS BIGINT) AS ip_from, TRY_CAST(ip_to AS BIGINT) AS ip_to, code, country
    FROM ip_ranges
    WHERE regexp_full_match(ip_from, '[0-9]+') AND regexp_full_match(ip_to, '[0-9]+')
      AND TRY_CAST(ip_from AS HUGEINT) <= 4294967295 AND TRY_CAST(ip_to AS HUGEINT) <= 4294967295
      AND code IS NOT NULL AND country IS NOT NULL
),
floors AS (SELECT ip_from, min(country) AS country FROM ranges GROUP BY ip_from)
SELECT ip_from, ip_to, code, country FROM ranges
