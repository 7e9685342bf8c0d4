SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS date,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS active_users,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN CASE WHEN userId <> '' THEN userId END END) AS playing_users,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(*) FILTER (WHERE page = 'NextSong' AND level = 'paid') AS paid_plays
FROM play_log WHERE ts IS NOT NULL GROUP BY 1
