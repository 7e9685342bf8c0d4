SELECT sessionId AS session_id, CAST(max(CASE WHEN userId <> '' THEN userId END) AS INTEGER) AS user_id,
       make_timestamp(min(ts) * 1000) AS start_time, make_timestamp(max(ts) * 1000) AS end_time,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS play_seconds
FROM play_log GROUP BY sessionId
