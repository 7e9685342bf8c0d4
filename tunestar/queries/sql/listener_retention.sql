WITH played AS (
  SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
  FROM play_log WHERE page = 'NextSong' AND userId <> '' AND ts IS NOT NULL),
cohorts AS (SELECT userId, min(week) AS cohort_week FROM played GROUP BY userId),
weeks AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAYS)) AS DATE) AS week FROM played)
SELECT cohort_week, w.week, count(DISTINCT c.userId) AS cohort_users, count(DISTINCT p.userId) AS active_users
FROM cohorts c JOIN weeks w ON w.week >= cohort_week
LEFT JOIN played p ON p.userId = c.userId AND p.week = w.week
GROUP BY cohort_week, w.week
