WITH moments AS (
  SELECT CAST(userId AS INTEGER) AS user_id, ts, CASE WHEN bool_or(level = 'paid') THEN 'paid' ELSE max(level) END AS level
  FROM play_log WHERE userId <> '' AND ts IS NOT NULL GROUP BY ALL),
starts AS (
  SELECT * FROM moments QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts))
SELECT user_id, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY user_id ORDER BY ts) * 1000) AS valid_to
FROM starts
