WITH c AS (SELECT log_day AS day, line, count(*) AS n FROM access_lines GROUP BY log_day, line)
SELECT day, CAST(sum(n) AS BIGINT) AS lines, count(*) AS distinct_lines, count(*) FILTER (WHERE n > 1) AS repeated_texts,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_copies
FROM c GROUP BY day
