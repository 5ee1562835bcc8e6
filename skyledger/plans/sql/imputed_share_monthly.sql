-- Days, imputed days and their share per counter and month of the cleaned series.
SELECT counter_id, last_day(date) AS month_end, count(*) AS days,
       count(*) FILTER (WHERE imputed) AS imputed_days,
       count(*) FILTER (WHERE imputed) / count(*) AS imputed_share
FROM {{clean_daily_traffic}} c GROUP BY counter_id, last_day(date)
