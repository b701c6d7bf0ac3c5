WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY body ORDER BY seq) AS copy FROM envelopes)
SELECT timezone('UTC', arrived_at)::DATE AS dt, table_name, change_type, outcome,
       count(*) AS messages, count(body) FILTER (copy > 1) AS repeats
FROM numbered
GROUP BY ALL
