SELECT seq,
       CASE WHEN NOT well_formed THEN 'malformed' WHEN coalesce(mid, '') = '' THEN 'no_mid'
            WHEN ts IS NULL THEN 'bad_ts' ELSE 'ok' END AS status,
       is_launch, mid, uid, ar, ch, vc, ts, dt, hr, mi
FROM parsed_logs
