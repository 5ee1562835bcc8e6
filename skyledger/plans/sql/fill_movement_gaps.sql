-- Absent days of each counter with its rounded monthly means: fused cells split,
-- the latest row per counter and day, present if both counts are there.
WITH parsed AS (
    SELECT counter_id, loaded_at,
           coalesce(try_strptime(trim(report_date), '%d.%m.%y'),
                    try_strptime(trim(report_date), '%Y-%m-%d'))::DATE AS date,
           CASE WHEN merged IS NULL THEN arrivals
                ELSE try_cast(nullif(regexp_extract(merged, '^ *([+-]?[0-9]+) ', 1), '') AS BIGINT) END AS arrivals,
           CASE WHEN merged IS NULL THEN departures
                ELSE try_cast(nullif(regexp_extract(merged, '^[^ ]* +([+-]?[0-9]+) *$', 1), '') AS BIGINT) END AS departures
    FROM daily_movements),
ranked AS (SELECT *, row_number() OVER (PARTITION BY counter_id, date ORDER BY loaded_at DESC,
                                        departures DESC NULLS LAST, arrivals DESC NULLS LAST) AS rn
           FROM parsed WHERE date IS NOT NULL),
p AS (SELECT * FROM ranked WHERE rn = 1 AND departures IS NOT NULL AND arrivals IS NOT NULL),
span AS (SELECT counter_id, min(date) lo, max(date) hi FROM p GROUP BY counter_id),
cal AS (SELECT counter_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM span),
gaps AS (SELECT c.* FROM cal c ANTI JOIN p ON c.counter_id = p.counter_id AND c.date = p.date),
m AS (SELECT counter_id, date_trunc('month', date) AS mo,
             round_even(avg(departures), 0)::BIGINT AS departures,
             round_even(avg(arrivals), 0)::BIGINT AS arrivals
      FROM p GROUP BY counter_id, date_trunc('month', date))
SELECT g.counter_id, g.date, m.departures, m.arrivals
FROM gaps g LEFT JOIN m ON g.counter_id = m.counter_id AND date_trunc('month', g.date) = m.mo
