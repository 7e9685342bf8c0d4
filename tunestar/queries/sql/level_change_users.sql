WITH r AS (
  SELECT DISTINCT CAST(userId AS INTEGER) AS user_id, ts, itemInSession, level
  FROM play_log WHERE userId <> '' AND ts IS NOT NULL),
o AS (
  SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, itemInSession, level) AS prev,
         row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, itemInSession DESC, level DESC) AS back
  FROM r)
SELECT user_id, CAST(count(*) FILTER (WHERE prev IS NOT NULL AND prev <> level) AS BIGINT) AS switches,
       make_timestamp(min(ts) FILTER (WHERE level = 'paid') * 1000) AS first_paid,
       max(CASE WHEN back = 1 THEN level END) AS last_level
FROM o GROUP BY user_id HAVING min(level) <> max(level)
