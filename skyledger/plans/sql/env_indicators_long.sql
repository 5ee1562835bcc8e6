-- Indicators with one row per year, NULL values kept.
SELECT source_id, airport, indicator, unit, unnest([2017, 2018, 2019, 2020]) AS year,
       unnest([v2017, v2018, v2019, v2020]) AS value
FROM {{environment_indicators}} e
