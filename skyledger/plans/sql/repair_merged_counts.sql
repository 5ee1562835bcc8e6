-- Every raw row with fused "<arrivals> <departures>" cells split at the first space.
SELECT airport_code, counter_id, report_date,
       CASE WHEN merged IS NOT NULL THEN
            CASE WHEN regexp_full_match(trim(split_part(merged, ' ', 1)), '[+-]?[0-9]+')
                 THEN trim(split_part(merged, ' ', 1))::BIGINT END
            ELSE arrivals END AS arrivals,
       CASE WHEN merged IS NOT NULL THEN
            CASE WHEN strpos(merged, ' ') > 0
                      AND regexp_full_match(trim(substr(merged, strpos(merged, ' ') + 1)), '[+-]?[0-9]+')
                 THEN trim(substr(merged, strpos(merged, ' ') + 1))::BIGINT END
            ELSE departures END AS departures
FROM daily_movements
