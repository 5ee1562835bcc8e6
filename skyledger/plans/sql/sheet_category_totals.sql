-- Yearly sheet totals per company, airport label and category.
SELECT company_name, airport, category, year(month)::INT AS year, sum(amount)::BIGINT AS amount
FROM {{monthly_traffic_from_sheets}} f GROUP BY company_name, airport, category, year(month)
