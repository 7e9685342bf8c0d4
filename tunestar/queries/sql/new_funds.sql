WITH cur AS (SELECT * FROM fund_listing WHERE snapshot_date = (SELECT max(snapshot_date) FROM fund_listing))
SELECT series_id, regexp_replace(fund_name, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS fund_name, adviser, listed_on
FROM cur WHERE series_id NOT IN (SELECT series_id FROM fund_filings)
