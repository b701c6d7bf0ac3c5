SELECT dt, vc, count(*) AS logs,
       count(*) FILTER (fault = 'no_mid') AS no_mid,
       count(*) FILTER (fault = 'bad_ts') AS bad_ts,
       count(*) FILTER (fault = 'ahead') AS ahead,
       count(*) FILTER (fault = 'delayed') AS delayed
FROM (
    SELECT make_timestamp(epoch_us(arrived_at))::DATE AS dt, common.vc AS vc,
           CASE WHEN coalesce(common.mid, '') = '' THEN 'no_mid'
                WHEN ts IS NULL OR ts < 0 OR ts >= epoch_ms(TIMESTAMP '2100-01-01') THEN 'bad_ts'
                WHEN ts > epoch_ms(arrived_at) + 600000 THEN 'ahead'
                WHEN ts < epoch_ms(arrived_at) - 600000 THEN 'delayed' END AS fault
    FROM app_log
)
GROUP BY dt, vc
