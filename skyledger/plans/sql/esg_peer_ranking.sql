-- Names ranked by lowest ESG risk score; equal scores share a rank.
WITH n AS (SELECT trim(airport) AS airport, min(esg_score) AS esg_score FROM {{esg_ratings}} e
           WHERE esg_score IS NOT NULL AND airport IS NOT NULL GROUP BY trim(airport))
SELECT airport, esg_score, (rank() OVER (ORDER BY esg_score))::INT AS rank, count(*) OVER () AS peers FROM n
