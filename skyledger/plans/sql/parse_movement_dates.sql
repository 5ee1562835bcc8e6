-- Rows per report_date format with the parsed span.
WITH d AS (SELECT try_strptime(trim(report_date), '%d.%m.%y')::DATE AS a,
                  try_strptime(trim(report_date), '%Y-%m-%d')::DATE AS b
           FROM daily_movements)
SELECT CASE WHEN a IS NOT NULL THEN 'dd.MM.yy' WHEN b IS NOT NULL THEN 'yyyy-MM-dd' ELSE 'unparsed' END AS format,
       count(*) AS rows, min(coalesce(a, b)) AS min_date, max(coalesce(a, b)) AS max_date
FROM d GROUP BY 1
