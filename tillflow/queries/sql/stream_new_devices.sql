SELECT mid, dt AS first_dt, ts AS first_ts, max(ts) OVER (PARTITION BY mid) AS last_ts, ch AS first_ch, vc AS first_vc
FROM launches
QUALIFY row_number() OVER (PARTITION BY mid ORDER BY ts, seq) = 1
