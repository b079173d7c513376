SELECT log_day AS day, line FROM access_lines WHERE log_day = (SELECT max(log_day) FROM access_lines)
