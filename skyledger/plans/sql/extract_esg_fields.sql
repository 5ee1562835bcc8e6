-- Every rating field element of the rating pages, in page order per class.
WITH p AS (SELECT page_id, html FROM web_pages WHERE kind = 'esg'),
f AS (SELECT page_id, 'esg-title' AS field,
             regexp_extract_all(html, '(?s)<h2 class="esg-title"[^>]*>(.*?)</h2>', 1) AS l FROM p
      UNION ALL SELECT page_id, 'esg-score', regexp_extract_all(html, '(?s)<span class="esg-score"[^>]*>(.*?)</span>', 1) FROM p
      UNION ALL SELECT page_id, 'esg-pct', regexp_extract_all(html, '(?s)<span class="esg-pct"[^>]*>(.*?)</span>', 1) FROM p
      UNION ALL SELECT page_id, 'esg-level', regexp_extract_all(html, '(?s)<span class="esg-level"[^>]*>(.*?)</span>', 1) FROM p
      UNION ALL SELECT page_id, 'risk-score', regexp_extract_all(html, '(?s)<span class="risk-score"[^>]*>(.*?)</span>', 1) FROM p)
SELECT page_id, field, (generate_subscripts(l, 1) - 1)::INT AS pos,
       trim(regexp_replace(unnest(l), '<[^>]*>', '', 'g')) AS value
FROM f
