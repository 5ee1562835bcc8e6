-- Row counts of every table the refresh job writes: staged tables, reports and side tables.
SELECT 'daily_flights' AS table_name, count(*) AS rows FROM {{clean_daily_traffic}} a
UNION ALL SELECT 'share_prices', count(*) FROM {{clean_share_prices}} b
UNION ALL SELECT 'case_counts', count(*) FROM {{clean_case_counts}} c
UNION ALL SELECT 'airport_env_ind', count(*) FROM {{environment_indicators}} d
UNION ALL SELECT 'airport', count(*) FROM {{clean_company_profiles}} e
UNION ALL SELECT 'monthly_traffic', count(*) FROM {{monthly_traffic_from_sheets}} f
UNION ALL SELECT 'agg_airport_summary', count(*) FROM {{company_summary}} g
UNION ALL SELECT 'agg_share_price', count(*) FROM {{monthly_close}} h
UNION ALL SELECT 'agg_covid', count(*) FROM {{daily_cases}} i
UNION ALL SELECT 'agg_flights', count(*) FROM {{monthly_flights}} j
UNION ALL SELECT 'esg_ratings', count(*) FROM {{esg_ratings}} k
UNION ALL SELECT 'profile_records', count(*) FROM {{extract_profile_records}} l WHERE NOT rejected
UNION ALL SELECT 'rejected_pages', count(*) FROM {{extract_profile_records}} m WHERE rejected
UNION ALL SELECT 'company_directory', count(*) FROM {{company_directory}} n
UNION ALL SELECT 'sigma_kept', count(*) FROM {{sigma_filter_movements}} o
UNION ALL SELECT 'sigma_removed', count(*) FROM {{traffic_outlier_report}} p
UNION ALL SELECT 'typed_quotes', (SELECT count(*) FROM share_quotes) - count(*) FROM {{quarantine_bad_quotes}} q
UNION ALL SELECT 'rejected_quotes', count(*) FROM {{quarantine_bad_quotes}} r
UNION ALL SELECT 'airport_src', count(*) FROM {{clean_company_profiles}} s
UNION ALL SELECT 'airport_dirty', count(*) FROM {{dirtify_company_profiles}} t
UNION ALL SELECT 'airport_stage', count(*) FROM (SELECT DISTINCT * FROM {{clean_company_profiles}}) u
