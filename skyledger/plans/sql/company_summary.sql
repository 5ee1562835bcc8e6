-- One row per priced company with ESG score, price statistics, cases, flights and CO2.
WITH c AS {{clean_company_profiles}},
e AS {{esg_ratings}},
ac AS {{annual_cases}},
af AS {{annual_flights}}
SELECT c.company_id, c.company_name, c.ticker, c.country, e.esg_score,
       s.mean_share_price, s.max_share_price, s.min_share_price,
       (SELECT new_cases FROM ac WHERE ac.country = c.country AND ac.year = 2020) AS cases_2020,
       (SELECT new_cases FROM ac WHERE ac.country = c.country AND ac.year = 2021) AS cases_2021,
       (SELECT flights FROM af WHERE af.company_id = c.company_id AND af.year = 2019) AS flights_2019,
       (SELECT flights FROM af WHERE af.company_id = c.company_id AND af.year = 2020) AS flights_2020,
       (SELECT flights FROM af WHERE af.company_id = c.company_id AND af.year = 2021) AS flights_2021,
       m.co2_2018, m.co2_2019, m.co2_2020
FROM c LEFT JOIN e ON e.airport = c.company_name
JOIN {{share_price_stats}} s ON s.ticker = c.ticker
LEFT JOIN {{emissions_summary}} m ON m.company_id = c.company_id
