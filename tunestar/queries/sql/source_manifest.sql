SELECT path, count(*) AS lines, CAST(sum(strlen(body) + 1) AS BIGINT) AS bytes
FROM landing_lines WHERE starts_with(path, 'log_data/2018/11/') GROUP BY path
