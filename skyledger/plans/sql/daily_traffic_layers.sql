-- Row counts of the source, dirty and re-cleaned stage layers of the daily series.
WITH src AS {{clean_daily_traffic}},
dirty AS {{dirtify_daily_traffic}},
d1 AS (SELECT * FROM dirty WHERE departures IS NOT NULL AND departures > 0),
s1 AS (SELECT counter_id, avg(departures) + 2 * stddev_samp(departures) AS b FROM d1 GROUP BY counter_id),
k1 AS (SELECT d1.* FROM d1 JOIN s1 USING (counter_id) WHERE d1.departures < s1.b),
d2 AS (SELECT * FROM k1 WHERE arrivals IS NOT NULL AND arrivals > 0),
s2 AS (SELECT counter_id, avg(arrivals) + 2 * stddev_samp(arrivals) AS b FROM d2 GROUP BY counter_id),
kept AS (SELECT d2.* FROM d2 JOIN s2 USING (counter_id) WHERE d2.arrivals < s2.b),
span AS (SELECT counter_id, min(date) AS lo, max(date) AS hi FROM kept GROUP BY counter_id),
cal AS (SELECT counter_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM span)
SELECT 'src' AS layer, count(*) AS rows FROM src
UNION ALL SELECT 'dirty', count(*) FROM dirty
UNION ALL SELECT 'stage', count(*) FROM cal
