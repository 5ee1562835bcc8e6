-- Airport-day totals over the current row of every counter and day.
SELECT airport_code, date, sum(departures) AS departures, sum(arrivals) AS arrivals, count(*) AS counters
FROM {{merge_late_movements}} m GROUP BY airport_code, date
