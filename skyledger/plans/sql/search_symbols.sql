-- Distinct symbols of the lookup tables of search pages, found by the header's Symbol column.
WITH s AS (SELECT page_id, row_no, cells FROM {{extract_page_tables}} t
           WHERE page_id IN (SELECT page_id FROM web_pages WHERE kind = 'search')),
h AS (SELECT page_id, list_position(cells, 'Symbol') AS i FROM s WHERE row_no = 0),
v AS (SELECT trim(s.cells[h.i]) AS symbol FROM s JOIN h USING (page_id) WHERE s.row_no > 0 AND h.i IS NOT NULL AND h.i > 0)
SELECT DISTINCT symbol FROM v WHERE symbol IS NOT NULL AND symbol <> ''
