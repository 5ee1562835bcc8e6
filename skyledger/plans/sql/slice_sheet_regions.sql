-- Yearly regions (header row and the 24 rows after it) of each sheet.
WITH r AS (
    SELECT doc_id, row_no, cells,
           CASE WHEN row_no BETWEEN 5 AND 29 THEN 5 WHEN row_no BETWEEN 34 AND 58 THEN 34
                WHEN row_no BETWEEN 63 AND 87 THEN 63 WHEN row_no BETWEEN 92 AND 116 THEN 92 END AS h
    FROM traffic_sheets)
SELECT doc_id, CASE h WHEN 5 THEN 2021 WHEN 34 THEN 2020 WHEN 63 THEN 2019 ELSE 2018 END AS year,
       row_no - h AS pos,
       [cells[i] FOR i IN range(1, 14)] AS cells
FROM r WHERE h IS NOT NULL
