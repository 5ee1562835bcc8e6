-- 2020 and 2021 monthly flights against the same month of 2019.
WITH m AS {{monthly_flights}}
SELECT a.company_id, a.month_end, a.flights, b.flights AS flights_2019, a.flights / b.flights AS ratio
FROM m a JOIN m b ON a.company_id = b.company_id AND month(a.month_end) = month(b.month_end)
                 AND year(b.month_end) = 2019
WHERE year(a.month_end) IN (2020, 2021)
