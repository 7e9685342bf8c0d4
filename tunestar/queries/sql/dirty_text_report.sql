SELECT 'artist' AS column_name, count(*) FILTER (WHERE artist IS NULL) AS nulls,
       count(*) FILTER (WHERE artist = '') AS empty,
       count(*) FILTER (WHERE artist <> '' AND regexp_full_match(artist, '[ \t\n\r]*')) AS blank,
       count(*) FILTER (WHERE NOT regexp_full_match(artist, '[ \t\n\r]*') AND regexp_matches(artist, '^[ \t\n\r]|[ \t\n\r]$')) AS padded,
       count(*) FILTER (WHERE strlen(artist) > 256) AS overlong
FROM play_log
UNION ALL
SELECT 'auth' AS column_name, count(*) FILTER (WHERE auth IS NULL) AS nulls,
       count(*) FILTER (WHERE auth = '') AS empty,
       count(*) FILTER (WHERE auth <> '' AND regexp_full_match(auth, '[ \t\n\r]*')) AS blank,
       count(*) FILTER (WHERE NOT regexp_full_match(auth, '[ \t\n\r]*') AND regexp_matches(auth, '^[ \t\n\r]|[ \t\n\r]$')) AS padded,
       count(*) FILTER (WHERE strlen(auth) > 256) AS overlong
FROM play_log
UNION ALL
SELECT 'firstName' AS column_name, count(*) FILTER (WHERE firstName IS NULL) AS nulls,
       count(*) FILTER (WHERE firstName = '') AS empty,
       count(*) FILTER (WHERE firstName <> '' AND regexp_full_match(firstName, '[ \t\n\r]*')) AS blank,
       count(*) FILTER (WHERE NOT regexp_full_match(firstName, '[ \t\n\r]*') AND regexp_matches(firstName, '^[ \t\n\r]|[ \t\n\r]$')) AS padded,
       count(*) FILTER (WHERE strlen(firstName) > 256) AS overlong
FROM play_log
UNION ALL
SELECT 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS nulls,
       count(*) FILTER (WHERE gender = '') AS empty,
       count(*) FILTER (WHERE gender <> '' AND regexp_full_match(gender, '[ \t\n\r]*')) AS blank,
       count(*) FILTER (WHERE NOT regexp_full_match(gender, '[ \t\n\r]*') AND regexp_matches(gender, '^[ \t\n\r]|[ \t\n\r]$')) AS padded,
       count(*) FILTER (WHERE strlen(gender) > 256) AS overlong
FROM play_log
UNION ALL
SELECT 'lastName' AS column_name, count(*) FILTER (WHERE lastName IS NULL) AS nulls,
       count(*) FILTER (WHERE lastName = '') AS empty,
       count(*) FILTER (WHERE lastName <> '' AND regexp_full_match(lastName, '[ \t\n\r]*')) AS blank,
       count(*) FILTER (WHERE NOT regexp_full_match(lastName, '[ \t\n\r]*') AND regexp_matches(lastName, '^[ \t\n\r]|[ \t\n\r]$')) AS padded,
       count(*) FILTER (WHERE strlen(lastName) > 256) AS overlong
FROM play_log
UNION ALL
SELECT 'level' AS column_name, count(*) FILTER (WHERE level IS NULL) AS nulls,
       count(*) FILTER (WHERE level = '') AS empty,
       count(*) FILTER (WHERE level <> '' AND regexp_full_match(level, '[ \t\n\r]*')) AS blank,
       count(*) FILTER (WHERE NOT regexp_full_match(level, '[ \t\n\r]*') AND regexp_matches(level, '^[ \t\n\r]|[ \t\n\r]$')) AS padded,
       count(*) FILTER (WHERE strlen(level) > 256) AS overlong
FROM play_log
UNION ALL
SELECT 'location' AS column_name, count(*) FILTER (WHERE location IS NULL) AS nulls,
       count(*) FILTER (WHERE location = '') AS empty,
       count(*) FILTER (WHERE location <> '' AND regexp_full_match(location, '[ \t\n\r]*')) AS blank,
       count(*) FILTER (WHERE NOT regexp_full_match(location, '[ \t\n\r]*') AND regexp_matches(location, '^[ \t\n\r]|[ \t\n\r]$')) AS padded,
       count(*) FILTER (WHERE strlen(location) > 256) AS overlong
FROM play_log
UNION ALL
SELECT 'method' AS column_name, count(*) FILTER (WHERE method IS NULL) AS nulls,
       count(*) FILTER (WHERE method = '') AS empty,
       count(*) FILTER (WHERE method <> '' AND regexp_full_match(method, '[ \t\n\r]*')) AS blank,
       count(*) FILTER (WHERE NOT regexp_full_match(method, '[ \t\n\r]*') AND regexp_matches(method, '^[ \t\n\r]|[ \t\n\r]$')) AS padded,
       count(*) FILTER (WHERE strlen(method) > 256) AS overlong
FROM play_log
UNION ALL
SELECT 'page' AS column_name, count(*) FILTER (WHERE page IS NULL) AS nulls,
       count(*) FILTER (WHERE page = '') AS empty,
       count(*) FILTER (WHERE page <> '' AND regexp_full_match(page, '[ \t\n\r]*')) AS blank,
       count(*) FILTER (WHERE NOT regexp_full_match(page, '[ \t\n\r]*') AND regexp_matches(page, '^[ \t\n\r]|[ \t\n\r]$')) AS padded,
       count(*) FILTER (WHERE strlen(page) > 256) AS overlong
FROM play_log
UNION ALL
SELECT 'song' AS column_name, count(*) FILTER (WHERE song IS NULL) AS nulls,
       count(*) FILTER (WHERE song = '') AS empty,
       count(*) FILTER (WHERE song <> '' AND regexp_full_match(song, '[ \t\n\r]*')) AS blank,
       count(*) FILTER (WHERE NOT regexp_full_match(song, '[ \t\n\r]*') AND regexp_matches(song, '^[ \t\n\r]|[ \t\n\r]$')) AS padded,
       count(*) FILTER (WHERE strlen(song) > 256) AS overlong
FROM play_log
UNION ALL
SELECT 'userAgent' AS column_name, count(*) FILTER (WHERE userAgent IS NULL) AS nulls,
       count(*) FILTER (WHERE userAgent = '') AS empty,
       count(*) FILTER (WHERE userAgent <> '' AND regexp_full_match(userAgent, '[ \t\n\r]*')) AS blank,
       count(*) FILTER (WHERE NOT regexp_full_match(userAgent, '[ \t\n\r]*') AND regexp_matches(userAgent, '^[ \t\n\r]|[ \t\n\r]$')) AS padded,
       count(*) FILTER (WHERE strlen(userAgent) > 256) AS overlong
FROM play_log
UNION ALL
SELECT 'userId' AS column_name, count(*) FILTER (WHERE userId IS NULL) AS nulls,
       count(*) FILTER (WHERE userId = '') AS empty,
       count(*) FILTER (WHERE userId <> '' AND regexp_full_match(userId, '[ \t\n\r]*')) AS blank,
       count(*) FILTER (WHERE NOT regexp_full_match(userId, '[ \t\n\r]*') AND regexp_matches(userId, '^[ \t\n\r]|[ \t\n\r]$')) AS padded,
       count(*) FILTER (WHERE strlen(userId) > 256) AS overlong
FROM play_log
UNION ALL
SELECT 'source_file' AS column_name, count(*) FILTER (WHERE source_file IS NULL) AS nulls,
       count(*) FILTER (WHERE source_file = '') AS empty,
       count(*) FILTER (WHERE source_file <> '' AND regexp_full_match(source_file, '[ \t\n\r]*')) AS blank,
       count(*) FILTER (WHERE NOT regexp_full_match(source_file, '[ \t\n\r]*') AND regexp_matches(source_file, '^[ \t\n\r]|[ \t\n\r]$')) AS padded,
       count(*) FILTER (WHERE strlen(source_file) > 256) AS overlong
FROM play_log
