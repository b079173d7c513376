WITH ranges AS (
    SELECT DISTINCT TRY_CAST(ip_from AS BIGINT) AS ip_from, TRY_CAST(ip_to AS BIGINT) AS ip_to, code, country
    FROM ip_ranges
    WHERE regexp_full_match(ip_from, '[0-9]+') AND regexp_full_match(ip_to, '[0-9]+')
      AND TRY_CAST(ip_from AS HUGEINT) <= 4294967295 AND TRY_CAST(ip_to AS HUGEINT) <= 4294967295
      AND code IS NOT NULL AND country IS NOT NULL
),
floors AS (SELECT ip_from, min(country) AS country FROM ranges GROUP BY ip_from),
nxt AS (SELECT r.*, (SELECT min(q.ip_from) FROM ranges q WHERE q.ip_from > r.ip_from) AS next_from FROM ranges r),
readable_flag AS (
    SELECT coalesce(regexp_full_match(ip_from, '[0-9]+') AND regexp_full_match(ip_to, '[0-9]+')
                    AND TRY_CAST(ip_from AS HUGEINT) <= 4294967295 AND TRY_CAST(ip_to AS HUGEINT) <= 4294967295
                    AND code IS NOT NULL AND country IS NOT NULL, false) AS ok
    FROM ip_ranges
)
SELECT 'unreadable' AS issue, count(*) FILTER (WHERE NOT ok) AS "rows" FROM readable_flag
UNION ALL SELECT 'repeated', (SELECT count(*) FROM ip_ranges) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ip_ranges))
UNION ALL SELECT 'inverted', count(*) FILTER (WHERE ip_to < ip_from) FROM nxt
UNION ALL SELECT 'gap', count(*) FILTER (WHERE ip_to + 1 < next_from) FROM nxt
UNION ALL SELECT 'overlap', count(*) FILTER (WHERE ip_to >= next_from) FROM nxt
UNION ALL SELECT 'untidy_name', count(*) FILTER (WHERE regexp_matches(country, '^\s|\s$')) FROM nxt
