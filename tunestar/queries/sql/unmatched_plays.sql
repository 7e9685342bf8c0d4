WITH c AS (
  SELECT song, artist, count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
  FROM (SELECT * FROM play_log WHERE page = 'NextSong') p WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2)
SELECT c.song, c.artist, c.plays, c.listeners,
       EXISTS (SELECT 1 FROM song_catalog s WHERE s.title = c.song) AS title_known
FROM c
WHERE NOT EXISTS (SELECT 1 FROM song_catalog s WHERE s.title = c.song AND s.artist_name = c.artist)
