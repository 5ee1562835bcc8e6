-- Monthly flights beside the new cases of the company's country on the month's last day.
WITH m AS {{monthly_flights}},
cc AS (SELECT company_id, min(country) AS country FROM airport_sites GROUP BY company_id)
SELECT m.company_id, m.month_end, m.flights, d.new_cases
FROM m LEFT JOIN cc USING (company_id)
LEFT JOIN {{daily_cases}} d ON d.country = cc.country AND d.date = m.month_end
