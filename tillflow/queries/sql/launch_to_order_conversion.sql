WITH visits AS (SELECT dt, uid, min(ts) AS ts FROM launches WHERE uid <> '' GROUP BY dt, uid),
outcomes AS (
    SELECT dt, EXISTS (
        SELECT 1 FROM placed_orders o
        WHERE o.user_id::VARCHAR = v.uid AND o.dt = v.dt AND epoch_us(o.create_time) >= v.ts * 1000) AS bought
    FROM visits v
)
SELECT dt, count(*) AS active_users, count(*) FILTER (bought) AS buyers, buyers / active_users AS conversion
FROM outcomes
GROUP BY dt
