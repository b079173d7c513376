WITH toks AS (
    SELECT log_day AS day,
           list_transform(regexp_extract_all(line, '"([^"]*)"|\[([^\]]*)\]|(\S+)', 0),
               lambda x: CASE WHEN length(x) >= 2 AND (starts_with(x, '"') AND ends_with(x, '"')
                                                 OR starts_with(x, '[') AND ends_with(x, ']'))
                         THEN substr(x, 2, length(x) - 2) ELSE x END) AS tk
    FROM access_lines
),
lenient AS (
    SELECT day, tk[1] AS ip,
           CASE WHEN regexp_matches(tk[4], '^[^ ]+ .+$')
                THEN try_strptime(regexp_extract(tk[4], '^([^ ]+) ', 1), '%d/%b/%Y:%H:%M:%S') END AS ts,
           tk[5] AS request, tk[6] AS status
    FROM toks WHERE len(tk) >= 6
),
counted AS (SELECT * FROM lenient WHERE status = '200'), ranges AS (
    SELECT DISTINCT TRY_CAST(ip_from AS BIGINT) AS ip_from, TRY_CAST(ip_to AS BIGINT) AS ip_to, code, country
    FROM ip_ranges
    WHERE regexp_full_match(ip_from, '[0-9]+') AND regexp_full_match(ip_to, '[0-9]+')
      AND TRY_CAST(ip_from AS HUGEINT) <= 4294967295 AND TRY_CAST(ip_to AS HUGEINT) <= 4294967295
      AND code IS NOT NULL AND country IS NOT NULL
),
floors AS (SELECT ip_from, min(country) AS country FROM ranges GROUP BY ip_from),
located AS (
    SELECT s.*, f.country AS country
    FROM (SELECT *, CASE WHEN regexp_full_match(ip, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+') AND TRY_CAST(string_split(ip, '.')[1] AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(string_split(ip, '.')[2] AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(string_split(ip, '.')[3] AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(string_split(ip, '.')[4] AS BIGINT) BETWEEN 0 AND 255 THEN TRY_CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + TRY_CAST(string_split(ip, '.')[2] AS BIGINT) * 65536 + TRY_CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + TRY_CAST(string_split(ip, '.')[4] AS BIGINT) END AS ip_num FROM counted) s
    ASOF LEFT JOIN floors f ON s.ip_num >= f.ip_from
)
SELECT day, country, count(*) AS hits FROM located GROUP BY day, country
