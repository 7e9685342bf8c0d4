SELECT CAST(userId AS INTEGER) AS user_id, song, artist, count(*) AS plays,
       make_timestamp(max(ts) * 1000) AS last_play
FROM (SELECT * FROM play_log WHERE page = 'NextSong') p WHERE userId <> '' AND song IS NOT NULL AND artist IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2
