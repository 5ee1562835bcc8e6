-- Whole-table statistics of both counts, NULLs ignored.
SELECT 'departures' AS column_name, avg(departures) AS mean, stddev_samp(departures) AS sd,
       min(departures) AS min, max(departures) AS max, count(departures) AS n FROM daily_movements
UNION ALL
SELECT 'arrivals', avg(arrivals), stddev_samp(arrivals), min(arrivals), max(arrivals), count(arrivals)
FROM daily_movements
