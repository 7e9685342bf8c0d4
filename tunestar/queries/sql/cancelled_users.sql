WITH k AS (SELECT * FROM play_log WHERE userId <> '' AND ts IS NOT NULL),
c AS (SELECT userId, min(ts) AS cancel_ts FROM k WHERE page = 'Cancellation Confirmation' GROUP BY userId),
b AS (
  SELECT k.userId, count(*) FILTER (WHERE k.page = 'NextSong') AS plays_before,
         arg_max(k.level, (k.ts, k.itemInSession, k.level)) AS last_level
  FROM k JOIN c ON k.userId = c.userId WHERE k.ts < c.cancel_ts GROUP BY k.userId)
SELECT CAST(c.userId AS INTEGER) AS user_id, make_timestamp(c.cancel_ts * 1000) AS cancelled_at,
       coalesce(b.plays_before, 0) AS plays_before, b.last_level
FROM c LEFT JOIN b ON b.userId = c.userId
