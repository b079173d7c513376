SELECT log_day AS day,
       CASE WHEN m THEN g.ip END AS ip, CASE WHEN m THEN g.t END AS date, CASE WHEN m THEN g.url END AS url,
       CASE WHEN m THEN g.status END AS status, CASE WHEN m THEN g.referer END AS referer,
       CASE WHEN m THEN g.ua END AS user_agent
FROM (SELECT log_day, regexp_full_match(line, '([0-9.:]+) - - \[(\S+) [^"]+\] "\w+ ([^"]+) HTTP/[0-9.]+" ([0-9]+) [0-9]+ "([^"]+)" "(.*?)"') AS m,
             regexp_extract(line, '^([0-9.:]+) - - \[(\S+) [^"]+\] "\w+ ([^"]+) HTTP/[0-9.]+" ([0-9]+) [0-9]+ "([^"]+)" "(.*?)"$', ['ip', 't', 'url', 'status', 'referer', 'ua']) AS g
      FROM access_lines)
