SELECT CAST(userId AS INTEGER) AS user_id, count(*) AS plays, coalesce(sum(length), 0.0) AS play_seconds,
       count(DISTINCT CASE WHEN song IS NOT NULL THEN row(song, artist) END) AS songs,
       make_timestamp(min(ts) * 1000) AS first_play, make_timestamp(max(ts) * 1000) AS last_play
FROM (SELECT * FROM play_log WHERE page = 'NextSong') p WHERE userId <> '' GROUP BY 1
