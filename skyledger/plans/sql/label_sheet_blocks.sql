-- Measure rows of each region with the airport label of their six-row block.
WITH r AS (
    SELECT doc_id, row_no, cells,
           CASE WHEN row_no BETWEEN 6 AND 29 THEN 5 WHEN row_no BETWEEN 35 AND 58 THEN 34
                WHEN row_no BETWEEN 64 AND 87 THEN 63 WHEN row_no BETWEEN 93 AND 116 THEN 92 END AS h
    FROM traffic_sheets),
p AS (SELECT doc_id, CASE h WHEN 5 THEN 2021 WHEN 34 THEN 2020 WHEN 63 THEN 2019 ELSE 2018 END AS year,
             row_no - h AS pos, cells, (row_no - h - 1) // 6 AS blk FROM r WHERE h IS NOT NULL),
lab AS (SELECT doc_id, year, blk, trim(cells[1]) AS airport FROM p WHERE (pos - 1) % 6 = 0)
SELECT p.doc_id, p.year, lab.airport, trim(p.cells[1]) AS category, [p.cells[i] FOR i IN range(2, 14)] AS "values"
FROM p JOIN lab USING (doc_id, year, blk) WHERE (p.pos - 1) % 6 <> 0
