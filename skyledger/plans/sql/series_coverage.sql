-- Per counter span, presence, repeats and blanks over rows whose date parses.
WITH d AS (SELECT *, coalesce(try_strptime(trim(report_date), '%d.%m.%y'),
                              try_strptime(trim(report_date), '%Y-%m-%d'))::DATE AS date
           FROM daily_movements)
SELECT counter_id, min(airport_code) AS airport_code, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS days_present,
       (max(date) - min(date) + 1 - count(DISTINCT date))::BIGINT AS days_absent,
       count(*) - count(DISTINCT date) AS extra_rows,
       count(*) FILTER (WHERE departures IS NULL) AS null_departures,
       count(*) FILTER (WHERE arrivals IS NULL) AS null_arrivals
FROM d WHERE date IS NOT NULL GROUP BY counter_id
