-- Per company and month, flights from counters and from sheets.
WITH d AS (SELECT s.company_id, last_day(c.date) AS month_end, sum(c.flights)::BIGINT AS daily_flights
           FROM {{clean_daily_traffic}} c JOIN airport_sites s USING (airport_code) GROUP BY 1, 2),
sh AS (SELECT s.company_id, last_day(f.month) AS month_end, sum(f.amount)::BIGINT AS sheet_flights
       FROM {{monthly_traffic_from_sheets}} f
       JOIN airport_sites s ON s.airport_code = trim(regexp_extract(f.airport, '\(([^,)]*)', 1))
       WHERE f.category = 'Flugbewegungen (an + ab)' AND strpos(f.airport, ' Gruppe (') > 0 GROUP BY 1, 2)
SELECT coalesce(d.company_id, sh.company_id) AS company_id, coalesce(d.month_end, sh.month_end) AS month_end,
       daily_flights, sheet_flights
FROM d FULL JOIN sh ON d.company_id = sh.company_id AND d.month_end = sh.month_end
