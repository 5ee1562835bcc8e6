-- Raw rows kept by the per-counter two-sigma rule, departures then arrivals.
WITH r AS (SELECT *, row_number() OVER () AS _id FROM daily_movements),
d1 AS (SELECT * FROM r WHERE departures IS NOT NULL AND departures > 0),
s1 AS (SELECT counter_id, avg(departures) + 2 * stddev_samp(departures) AS b FROM d1 GROUP BY counter_id),
k1 AS (SELECT d1.* FROM d1 JOIN s1 USING (counter_id) WHERE d1.departures < s1.b),
d2 AS (SELECT * FROM k1 WHERE arrivals IS NOT NULL AND arrivals > 0),
s2 AS (SELECT counter_id, avg(arrivals) + 2 * stddev_samp(arrivals) AS b FROM d2 GROUP BY counter_id)
SELECT airport_code, counter_id, report_date, departures, arrivals, merged, page_no, line_no, loaded_at
FROM d2 JOIN s2 USING (counter_id) WHERE d2.arrivals < s2.b
