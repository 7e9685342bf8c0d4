SELECT CAST(row_number() OVER (ORDER BY plays DESC, song, artist) AS INTEGER) AS rank, song, artist, plays, listeners
FROM (SELECT song, artist, count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
      FROM (SELECT * FROM play_log WHERE page = 'NextSong') p WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY song, artist)
ORDER BY plays DESC, song, artist LIMIT 10
