WITH g AS (SELECT source_file, count(*) AS n FROM play_log GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId, source_file)
SELECT source_file, count(*) AS repeated_groups, CAST(sum(n - 1) AS BIGINT) AS extra_copies FROM g WHERE n > 1 GROUP BY source_file
