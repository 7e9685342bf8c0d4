WITH p AS (
  SELECT CAST(userId AS INTEGER) AS user_id, ts FROM (SELECT * FROM play_log WHERE page = 'NextSong') q WHERE userId <> '' AND ts IS NOT NULL),
g AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 1800000 THEN 0 ELSE 1 END AS new_window
  FROM p),
w AS (SELECT *, sum(new_window) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS wid FROM g)
SELECT user_id, make_timestamp(min(ts) * 1000) AS window_start, make_timestamp((max(ts) + 1800000) * 1000) AS window_end,
       count(*) AS plays
FROM w GROUP BY user_id, wid
