WITH ev AS (
SELECT CASE WHEN regexp_full_match(artist, '[ \t\n\r]*') THEN NULL WHEN strlen(artist) <= 256 THEN artist ELSE left(artist, list_max(list_filter(range(0, least(length(artist), 256) + 1), lambda k: strlen(left(artist, k::BIGINT)) <= 256))::BIGINT) END AS artist,
       CASE WHEN regexp_full_match(auth, '[ \t\n\r]*') THEN NULL WHEN strlen(auth) <= 256 THEN auth ELSE left(auth, list_max(list_filter(range(0, least(length(auth), 256) + 1), lambda k: strlen(left(auth, k::BIGINT)) <= 256))::BIGINT) END AS auth,
       CASE WHEN regexp_full_match(firstName, '[ \t\n\r]*') THEN NULL WHEN strlen(firstName) <= 256 THEN firstName ELSE left(firstName, list_max(list_filter(range(0, least(length(firstName), 256) + 1), lambda k: strlen(left(firstName, k::BIGINT)) <= 256))::BIGINT) END AS firstName,
       CASE WHEN regexp_full_match(gender, '[ \t\n\r]*') THEN NULL WHEN strlen(gender) <= 256 THEN gender ELSE left(gender, list_max(list_filter(range(0, least(length(gender), 256) + 1), lambda k: strlen(left(gender, k::BIGINT)) <= 256))::BIGINT) END AS gender,
       itemInSession,
       CASE WHEN regexp_full_match(lastName, '[ \t\n\r]*') THEN NULL WHEN strlen(lastName) <= 256 THEN lastName ELSE left(lastName, list_max(list_filter(range(0, least(length(lastName), 256) + 1), lambda k: strlen(left(lastName, k::BIGINT)) <= 256))::BIGINT) END AS lastName,
       length,
       CASE WHEN regexp_full_match(level, '[ \t\n\r]*') THEN NULL WHEN strlen(level) <= 256 THEN level ELSE left(level, list_max(list_filter(range(0, least(length(level), 256) + 1), lambda k: strlen(left(level, k::BIGINT)) <= 256))::BIGINT) END AS level,
       CASE WHEN regexp_full_match(location, '[ \t\n\r]*') THEN NULL WHEN strlen(location) <= 256 THEN location ELSE left(location, list_max(list_filter(range(0, least(length(location), 256) + 1), lambda k: strlen(left(location, k::BIGINT)) <= 256))::BIGINT) END AS location,
       CASE WHEN regexp_full_match(method, '[ \t\n\r]*') THEN NULL WHEN strlen(method) <= 256 THEN method ELSE left(method, list_max(list_filter(range(0, least(length(method), 256) + 1), lambda k: strlen(left(method, k::BIGINT)) <= 256))::BIGINT) END AS method,
       CASE WHEN regexp_full_match(page, '[ \t\n\r]*') THEN NULL WHEN strlen(page) <= 256 THEN page ELSE left(page, list_max(list_filter(range(0, least(length(page), 256) + 1), lambda k: strlen(left(page, k::BIGINT)) <= 256))::BIGINT) END AS page,
       registration,
       sessionId,
       CASE WHEN regexp_full_match(song, '[ \t\n\r]*') THEN NULL WHEN strlen(song) <= 256 THEN song ELSE left(song, list_max(list_filter(range(0, least(length(song), 256) + 1), lambda k: strlen(left(song, k::BIGINT)) <= 256))::BIGINT) END AS song,
       status,
       ts AS ts_ms, make_timestamp(ts * 1000) AS ts,
       CASE WHEN regexp_full_match(userAgent, '[ \t\n\r]*') THEN NULL WHEN strlen(userAgent) <= 256 THEN userAgent ELSE left(userAgent, list_max(list_filter(range(0, least(length(userAgent), 256) + 1), lambda k: strlen(left(userAgent, k::BIGINT)) <= 256))::BIGINT) END AS userAgent,
       CAST(CASE WHEN regexp_full_match(userId, '[ \t\n\r]*') THEN NULL WHEN strlen(userId) <= 256 THEN userId ELSE left(userId, list_max(list_filter(range(0, least(length(userId), 256) + 1), lambda k: strlen(left(userId, k::BIGINT)) <= 256))::BIGINT) END AS INTEGER) AS userId
FROM play_log
), so AS (
SELECT CASE WHEN regexp_full_match(song_id, '[ \t\n\r]*') THEN NULL WHEN strlen(song_id) <= 256 THEN song_id ELSE left(song_id, list_max(list_filter(range(0, least(length(song_id), 256) + 1), lambda k: strlen(left(song_id, k::BIGINT)) <= 256))::BIGINT) END AS song_id,
       num_songs,
       CASE WHEN regexp_full_match(title, '[ \t\n\r]*') THEN NULL WHEN strlen(title) <= 256 THEN title ELSE left(title, list_max(list_filter(range(0, least(length(title), 256) + 1), lambda k: strlen(left(title, k::BIGINT)) <= 256))::BIGINT) END AS title,
       CASE WHEN regexp_full_match(artist_name, '[ \t\n\r]*') THEN NULL WHEN strlen(artist_name) <= 256 THEN artist_name ELSE left(artist_name, list_max(list_filter(range(0, least(length(artist_name), 256) + 1), lambda k: strlen(left(artist_name, k::BIGINT)) <= 256))::BIGINT) END AS artist_name,
       artist_latitude,
       year,
       duration,
       CASE WHEN regexp_full_match(artist_id, '[ \t\n\r]*') THEN NULL WHEN strlen(artist_id) <= 256 THEN artist_id ELSE left(artist_id, list_max(list_filter(range(0, least(length(artist_id), 256) + 1), lambda k: strlen(left(artist_id, k::BIGINT)) <= 256))::BIGINT) END AS artist_id,
       artist_longitude,
       CASE WHEN regexp_full_match(artist_location, '[ \t\n\r]*') THEN NULL WHEN strlen(artist_location) <= 256 THEN artist_location ELSE left(artist_location, list_max(list_filter(range(0, least(length(artist_location), 256) + 1), lambda k: strlen(left(artist_location, k::BIGINT)) <= 256))::BIGINT) END AS artist_location
FROM song_catalog
), rows AS (
  SELECT DISTINCT make_timestamp((ev.ts_ms // 1000) * 1000000) AS start_time, ev.userId AS user_id, ev.level,
         so.song_id, so.artist_id, ev.sessionId AS session_id, ev.location, ev.userAgent AS user_agent
  FROM ev JOIN so ON ev.song = so.title AND ev.artist = so.artist_name
)
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST, session_id NULLS FIRST,
       song_id NULLS FIRST, artist_id NULLS FIRST, level NULLS FIRST, location NULLS FIRST,
       user_agent NULLS FIRST) - 1 AS BIGINT) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM rows
