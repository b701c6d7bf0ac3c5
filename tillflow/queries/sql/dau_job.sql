SELECT mid, uid, ar, ch, vc, dt, hr, mi, ts
FROM launches
QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY seq) = 1
