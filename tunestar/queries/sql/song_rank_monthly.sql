WITH c AS (
  SELECT strftime(make_timestamp(ts * 1000), '%Y-%m') AS month, song, artist, count(*) AS plays
  FROM (SELECT * FROM play_log WHERE page = 'NextSong') p WHERE song IS NOT NULL AND artist IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3)
SELECT month, song, artist, plays, CAST(dense_rank() OVER (PARTITION BY month ORDER BY plays DESC) AS INTEGER) AS rank
FROM c
