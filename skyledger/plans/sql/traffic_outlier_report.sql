-- Raw rows removed by the two-sigma rule, named by the first failing test.
WITH r AS (SELECT *, row_number() OVER () AS _id FROM daily_movements),
s1 AS (SELECT counter_id, avg(departures) + 2 * stddev_samp(departures) AS b
       FROM r WHERE departures > 0 GROUP BY counter_id),
t1 AS (SELECT r.*, CASE WHEN departures IS NULL THEN 'departures_missing'
                        WHEN departures <= 0 THEN 'departures_not_positive'
                        WHEN s1.b IS NULL OR NOT (departures < s1.b) THEN 'departures_high' END AS reason
       FROM r LEFT JOIN s1 USING (counter_id)),
s2 AS (SELECT counter_id, avg(arrivals) + 2 * stddev_samp(arrivals) AS b
       FROM t1 WHERE reason IS NULL AND arrivals > 0 GROUP BY counter_id),
t2 AS (SELECT t1.*, CASE WHEN reason IS NOT NULL THEN reason
                         WHEN arrivals IS NULL THEN 'arrivals_missing'
                         WHEN arrivals <= 0 THEN 'arrivals_not_positive'
                         WHEN s2.b IS NULL OR NOT (arrivals < s2.b) THEN 'arrivals_high' END AS reason2
       FROM t1 LEFT JOIN s2 USING (counter_id))
SELECT counter_id, report_date, departures, arrivals, reason2 AS reason FROM t2 WHERE reason2 IS NOT NULL
