WITH instants AS (
    SELECT mid, ts, bool_or(is_launch) AS is_launch, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) AS idle
    FROM usable_logs
    GROUP BY mid, ts
), numbered AS (
    SELECT *, count(*) FILTER (idle > 1800000) OVER (PARTITION BY mid ORDER BY ts) AS visit FROM instants
)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS logs, count(*) FILTER (is_launch) AS launches
FROM numbered
GROUP BY mid, visit
