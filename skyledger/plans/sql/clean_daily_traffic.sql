-- Gap-free daily series per counter: parse dates, split fused cells, keep the
-- latest row per counter and day, two-sigma filter on departures then
-- arrivals, then add absent days with rounded monthly means.
WITH parsed AS (
    SELECT airport_code, counter_id, loaded_at,
           coalesce(try_strptime(trim(report_date), '%d.%m.%y'),
                    try_strptime(trim(report_date), '%Y-%m-%d'))::DATE AS date,
           CASE WHEN merged IS NOT NULL THEN
                CASE WHEN regexp_full_match(trim(split_part(merged, ' ', 1)), '[+-]?[0-9]+')
                     THEN trim(split_part(merged, ' ', 1))::BIGINT END
                ELSE arrivals END AS arrivals,
           CASE WHEN merged IS NOT NULL THEN
                CASE WHEN regexp_full_match(trim(substr(merged, strpos(merged, ' ') + 1)), '[+-]?[0-9]+')
                          AND strpos(merged, ' ') > 0
                     THEN trim(substr(merged, strpos(merged, ' ') + 1))::BIGINT END
                ELSE departures END AS departures
    FROM daily_movements
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY counter_id, date
        ORDER BY loaded_at DESC, departures DESC NULLS LAST, arrivals DESC NULLS LAST) AS rn
    FROM parsed WHERE date IS NOT NULL
),
cur AS (SELECT airport_code, counter_id, date, departures, arrivals FROM ranked WHERE rn = 1),
d1 AS (SELECT * FROM cur WHERE departures IS NOT NULL AND departures > 0),
s1 AS (SELECT counter_id, avg(departures) + 2 * stddev_samp(departures) AS b FROM d1 GROUP BY counter_id),
k1 AS (SELECT d1.* FROM d1 JOIN s1 USING (counter_id) WHERE d1.departures < s1.b),
d2 AS (SELECT * FROM k1 WHERE arrivals IS NOT NULL AND arrivals > 0),
s2 AS (SELECT counter_id, avg(arrivals) + 2 * stddev_samp(arrivals) AS b FROM d2 GROUP BY counter_id),
kept AS (SELECT d2.* FROM d2 JOIN s2 USING (counter_id) WHERE d2.arrivals < s2.b),
span AS (SELECT counter_id, min(airport_code) AS airport_code, min(date) AS lo, max(date) AS hi
         FROM kept GROUP BY counter_id),
cal AS (SELECT counter_id, airport_code, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM span),
gaps AS (SELECT c.* FROM cal c ANTI JOIN kept k ON c.counter_id = k.counter_id AND c.date = k.date),
monthly AS (SELECT counter_id, date_trunc('month', date) AS m,
                   round_even(avg(departures), 0)::BIGINT AS departures,
                   round_even(avg(arrivals), 0)::BIGINT AS arrivals
            FROM kept GROUP BY counter_id, date_trunc('month', date)),
added AS (SELECT g.airport_code, g.counter_id, g.date, m.departures, m.arrivals, TRUE AS imputed
          FROM gaps g LEFT JOIN monthly m ON g.counter_id = m.counter_id AND date_trunc('month', g.date) = m.m)
SELECT airport_code, counter_id, date, departures, arrivals,
       departures + arrivals AS flights, imputed
FROM (SELECT airport_code, counter_id, date, departures, arrivals, FALSE AS imputed FROM kept
      UNION ALL SELECT * FROM added)
