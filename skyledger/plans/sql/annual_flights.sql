-- Yearly flights per company from the monthly report.
SELECT company_id, year(month_end)::INT AS year, sum(flights)::BIGINT AS flights
FROM {{monthly_flights}} m GROUP BY company_id, year(month_end)
