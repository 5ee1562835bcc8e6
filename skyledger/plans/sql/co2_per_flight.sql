-- CO2 per flight per company for 2019 and 2020.
WITH e AS {{emissions_summary}},
c AS (SELECT company_id, 2019 AS year, co2_2019 AS co2 FROM e UNION ALL SELECT company_id, 2020, co2_2020 FROM e)
SELECT c.company_id, c.year, c.co2, f.flights, c.co2 / f.flights AS co2_per_flight
FROM c JOIN {{annual_flights}} f ON f.company_id = c.company_id AND f.year = c.year
