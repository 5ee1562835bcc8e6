-- Dirty layer of the cleaned series: every tenth day of a month out, spikes, negatives, blanks.
WITH c AS {{clean_daily_traffic}},
p AS (SELECT counter_id, date, departures, arrivals,
             row_number() OVER (PARTITION BY counter_id, date_trunc('month', date) ORDER BY date) - 1 AS pos,
             row_number() OVER (PARTITION BY counter_id ORDER BY date) - 1 AS g
      FROM c)
SELECT counter_id, date,
       CASE WHEN g % 65 = 0 THEN NULL WHEN g % 60 = 0 THEN departures * 10 ELSE departures END AS departures,
       CASE WHEN g % 55 = 0 THEN arrivals * -5 ELSE arrivals END AS arrivals
FROM p WHERE pos % 10 <> 0
