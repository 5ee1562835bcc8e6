-- Calendar days inside each counter's span with no row (dates that parse only).
WITH d AS (SELECT counter_id, coalesce(try_strptime(trim(report_date), '%d.%m.%y'),
                                       try_strptime(trim(report_date), '%Y-%m-%d'))::DATE AS date
           FROM daily_movements),
p AS (SELECT DISTINCT counter_id, date FROM d WHERE date IS NOT NULL),
span AS (SELECT counter_id, min(date) lo, max(date) hi FROM p GROUP BY counter_id),
cal AS (SELECT counter_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM span)
SELECT c.counter_id, c.date FROM cal c ANTI JOIN p ON c.counter_id = p.counter_id AND c.date = p.date
