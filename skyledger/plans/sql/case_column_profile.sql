-- Type, non-null and null counts per column of the raw case table.
SELECT unnest(['location', 'continent', 'report_date', 'total_cases', 'new_cases', 'stringency_index', 'population']) AS column_name,
       unnest(['string', 'string', 'string', 'double', 'double', 'double', 'string']) AS data_type,
       unnest([count(location), count(continent), count(report_date), count(nullif(total_cases, 'NaN'::DOUBLE)),
               count(nullif(new_cases, 'NaN'::DOUBLE)), count(nullif(stringency_index, 'NaN'::DOUBLE)), count(population)]) AS non_null,
       unnest([count(*) - count(location), count(*) - count(continent), count(*) - count(report_date),
               count(*) - count(nullif(total_cases, 'NaN'::DOUBLE)), count(*) - count(nullif(new_cases, 'NaN'::DOUBLE)),
               count(*) - count(nullif(stringency_index, 'NaN'::DOUBLE)), count(*) - count(population)]) AS nulls,
       count(*) AS rows
FROM case_reports
