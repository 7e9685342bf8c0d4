WITH r AS (SELECT DISTINCT * FROM song_catalog WHERE song_id IS NOT NULL)
SELECT r.year, count(*) AS plays, count(DISTINCT r.song_id) AS songs
FROM (SELECT * FROM play_log WHERE page = 'NextSong') p JOIN r ON p.song = r.title AND p.artist = r.artist_name
GROUP BY r.year
