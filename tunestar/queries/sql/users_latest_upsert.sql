WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY CAST(userId AS INTEGER)
         ORDER BY ts DESC, itemInSession DESC NULLS LAST, (level = 'paid') DESC NULLS LAST,
                  firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST,
                  location DESC NULLS LAST) AS n
  FROM play_log WHERE userId <> '' AND ts IS NOT NULL)
SELECT CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level, location,
       make_timestamp(ts * 1000) AS last_seen
FROM r WHERE n = 1
