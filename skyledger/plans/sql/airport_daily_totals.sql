-- Cleaned daily counts summed over each airport's counters.
SELECT airport_code, date, sum(departures) AS departures, sum(arrivals) AS arrivals,
       sum(flights) AS flights, count(*) AS counters, count(*) FILTER (WHERE imputed) AS imputed_counters
FROM {{clean_daily_traffic}} c GROUP BY airport_code, date
