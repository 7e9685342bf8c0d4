WITH c AS (
  SELECT CAST(dayofweek(make_timestamp(ts * 1000)) AS INTEGER) AS weekday,
         CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, count(*) AS plays
  FROM (SELECT * FROM play_log WHERE page = 'NextSong') p WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT weekday, hour, plays, plays / sum(plays) OVER () AS share FROM c
