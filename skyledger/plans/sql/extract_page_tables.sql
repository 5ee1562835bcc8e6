-- Rows of the first closed lookup-table of every page, cells trimmed (regular expressions).
WITH t AS (SELECT page_id, regexp_extract(html, '(?s)<table class="lookup-table"[^>]*>(.*?)</table>', 1) AS body
           FROM web_pages),
r AS (SELECT page_id, regexp_extract_all(body, '(?s)<tr[^>]*>(.*?)</tr>', 1) AS trs FROM t WHERE body <> ''),
x AS (SELECT page_id, (generate_subscripts(trs, 1) - 1)::INT AS row_no, unnest(trs) AS tr FROM r)
SELECT page_id, row_no,
       list_transform(regexp_extract_all(tr, '(?s)<t[hd][^>]*>(.*?)</t[hd]>', 1),
                      lambda c: trim(regexp_replace(c, '<[^>]*>', '', 'g'))) AS cells
FROM x
