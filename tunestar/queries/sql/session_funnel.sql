WITH s AS (
  SELECT sessionId, min(ts) AS first_ts,
         max(CASE WHEN page = 'NextSong' THEN 1 ELSE 0 END) AS played,
         max(CASE WHEN page = 'Upgrade' THEN 1 ELSE 0 END) AS upgrade_page,
         max(CASE WHEN page = 'Submit Upgrade' THEN 1 ELSE 0 END) AS upgraded
  FROM play_log WHERE ts IS NOT NULL GROUP BY sessionId)
SELECT CAST(make_timestamp(first_ts * 1000) AS DATE) AS date, count(*) AS sessions,
       count(*) FILTER (WHERE played = 1) AS with_play,
       count(*) FILTER (WHERE upgrade_page = 1) AS with_upgrade_page,
       count(*) FILTER (WHERE upgraded = 1) AS with_upgrade
FROM s GROUP BY 1
