-- Latest-loaded row per counter and day; ties to larger departures, then arrivals.
WITH d AS (SELECT *, coalesce(try_strptime(trim(report_date), '%d.%m.%y'),
                              try_strptime(trim(report_date), '%Y-%m-%d'))::DATE AS date
           FROM daily_movements),
r AS (SELECT *, row_number() OVER (PARTITION BY counter_id, date
        ORDER BY loaded_at DESC, departures DESC NULLS LAST, arrivals DESC NULLS LAST) AS rn
      FROM d WHERE date IS NOT NULL)
SELECT airport_code, counter_id, date, departures, arrivals, merged, loaded_at FROM r WHERE rn = 1
