WITH m AS (
  SELECT date_trunc('month', make_timestamp(ts * 1000))::DATE AS m, artist, count(*) AS plays,
         count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
  FROM play_log WHERE page = 'NextSong' AND artist IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2)
SELECT strftime(a.m, '%Y-%m') AS month, a.artist, a.plays, a.listeners, b.listeners AS prev_listeners
FROM m a LEFT JOIN m b ON b.artist = a.artist AND b.m + INTERVAL 1 MONTH = a.m
