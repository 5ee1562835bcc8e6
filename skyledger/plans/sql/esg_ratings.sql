-- Ratings read from the rating pages with regular expressions (title in h2,
-- fields in span; nested tags stripped), plus the curated peers.
WITH p AS (SELECT page_id, html FROM web_pages WHERE kind = 'esg'),
f AS (SELECT page_id,
             regexp_extract_all(html, '(?s)<h2 class="esg-title"[^>]*>(.*?)</h2>', 1) AS t,
             regexp_extract_all(html, '(?s)<span class="esg-score"[^>]*>(.*?)</span>', 1) AS s,
             regexp_extract_all(html, '(?s)<span class="esg-pct"[^>]*>(.*?)</span>', 1) AS c,
             regexp_extract_all(html, '(?s)<span class="esg-level"[^>]*>(.*?)</span>', 1) AS l,
             regexp_extract_all(html, '(?s)<span class="risk-score"[^>]*>(.*?)</span>', 1) AS r
      FROM p)
SELECT trim(regexp_replace(t[-1], '<[^>]*>', '', 'g')) AS airport,
       try_cast(trim(s[-1]) AS DOUBLE) AS esg_score,
       trim(c[-1]) AS percentile, trim(l[-1]) AS level,
       try_cast(trim(r[1]) AS DOUBLE) AS environment_risk,
       try_cast(trim(r[2]) AS DOUBLE) AS social_risk,
       try_cast(trim(r[3]) AS DOUBLE) AS governance_risk
FROM f
UNION ALL
SELECT airport, esg_score, percentile, level, environment_risk, social_risk, governance_risk FROM esg_peers
