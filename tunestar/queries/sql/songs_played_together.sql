WITH heard AS (
  SELECT DISTINCT sessionId, song, artist FROM play_log WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL),
songs AS (SELECT song, artist, count(*) AS n FROM heard GROUP BY ALL)
SELECT a.song AS song_a, a.artist AS artist_a, b.song AS song_b, b.artist AS artist_b, count(*) AS sessions,
       any_value(x.n) AS sessions_a, any_value(y.n) AS sessions_b
FROM heard a JOIN heard b ON a.sessionId = b.sessionId AND (a.song < b.song OR (a.song = b.song AND a.artist < b.artist))
JOIN songs x ON x.song = a.song AND x.artist = a.artist JOIN songs y ON y.song = b.song AND y.artist = b.artist
GROUP BY a.song, a.artist, b.song, b.artist HAVING count(*) >= 2
