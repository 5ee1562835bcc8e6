-- Units attached by position among each table's data rows.
SELECT source_id, row_no, kpi,
       ['t', 't', 't', 'MWh', 'm3', 't', 'count'][row_number() OVER (PARTITION BY source_id ORDER BY row_no)] AS unit_attached
FROM env_kpis WHERE row_no <> 0
