SELECT make_timestamp((ts // 3600000) * 3600000 * 1000) AS window_start, count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM (SELECT * FROM play_log WHERE page = 'NextSong') p WHERE ts IS NOT NULL GROUP BY 1
