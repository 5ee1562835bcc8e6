-- Monthly mean close beside the new cases of the company's country on the month's last day.
SELECT m.ticker, m.month_end, m.close, d.new_cases
FROM {{monthly_close}} m JOIN {{clean_company_profiles}} p ON p.ticker = m.ticker
LEFT JOIN {{daily_cases}} d ON d.country = p.country AND d.date = m.month_end
