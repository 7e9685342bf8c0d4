WITH heard AS (
  SELECT DISTINCT sessionId, ts, song, artist, length FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL),
moments AS (
  SELECT sessionId, ts, lead(ts) OVER (PARTITION BY sessionId ORDER BY ts) AS next FROM (SELECT DISTINCT sessionId, ts FROM heard))
SELECT song, artist, count(*) AS followed, count(*) FILTER (WHERE next - h.ts < length * 1000) AS skipped
FROM heard h JOIN moments m ON h.sessionId = m.sessionId AND h.ts = m.ts
WHERE next IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL
GROUP BY song, artist
