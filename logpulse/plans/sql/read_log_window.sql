SELECT log_day AS day, line FROM access_lines
WHERE log_day BETWEEN (SELECT max(log_day) FROM access_lines) - 13 AND (SELECT max(log_day) FROM access_lines)
