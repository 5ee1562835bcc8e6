-- All indicator tables under one schema with typed yearly values.
SELECT source_id, trim(airport) AS airport, trim(kpi) AS indicator, unit,
       try_cast(replace(trim(y2017), ',', '') AS DOUBLE) AS v2017,
       try_cast(replace(trim(y2018), ',', '') AS DOUBLE) AS v2018,
       try_cast(replace(trim(y2019), ',', '') AS DOUBLE) AS v2019,
       try_cast(replace(trim(y2020), ',', '') AS DOUBLE) AS v2020
FROM env_kpis WHERE row_no <> 0
