SELECT 'play_log' AS table_name, count(*) AS row_count FROM play_log
UNION ALL SELECT 'song_catalog', count(*) FROM song_catalog
UNION ALL SELECT 'landing_lines', count(*) FROM landing_lines
UNION ALL SELECT 'fund_filings', count(*) FROM fund_filings
UNION ALL SELECT 'fund_listing', count(*) FROM fund_listing
