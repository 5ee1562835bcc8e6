-- Row counts of the six staged tables.
SELECT 'daily_flights' AS table_name, count(*) AS rows FROM {{clean_daily_traffic}} a
UNION ALL SELECT 'share_prices', count(*) FROM {{clean_share_prices}} b
UNION ALL SELECT 'case_counts', count(*) FROM {{clean_case_counts}} c
UNION ALL SELECT 'airport_env_ind', count(*) FROM {{environment_indicators}} d
UNION ALL SELECT 'airport', count(*) FROM {{clean_company_profiles}} e
UNION ALL SELECT 'monthly_traffic', count(*) FROM {{monthly_traffic_from_sheets}} f
