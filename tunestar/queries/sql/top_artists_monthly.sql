SELECT month, rank, artist, plays FROM (
  SELECT month, artist, plays,
         CAST(row_number() OVER (PARTITION BY month ORDER BY plays DESC, artist) AS INTEGER) AS rank
  FROM (SELECT strftime(make_timestamp(ts * 1000), '%Y-%m') AS month, artist, count(*) AS plays
        FROM (SELECT * FROM play_log WHERE page = 'NextSong') p WHERE artist IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5
