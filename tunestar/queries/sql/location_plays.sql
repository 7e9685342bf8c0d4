SELECT CASE WHEN regexp_replace(location, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') <> '' THEN regexp_replace(location, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') END AS location, count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM (SELECT * FROM play_log WHERE page = 'NextSong') p GROUP BY 1
