WITH r AS (
  SELECT source_file, CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date,
         CAST(make_timestamp(ts * 1000) AS DATE) AS event_date
  FROM play_log WHERE ts IS NOT NULL)
SELECT source_file, file_date, count(*) AS late_rows, CAST(max(file_date - event_date) AS INTEGER) AS max_days_late
FROM r WHERE event_date < file_date GROUP BY 1, 2
