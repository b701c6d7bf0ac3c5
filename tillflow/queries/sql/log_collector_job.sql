SELECT seq,
       CASE WHEN NOT well_formed THEN 'rejected' WHEN is_launch THEN 'start' ELSE 'event' END AS topic,
       coalesce(dt, timezone('UTC', arrived_at)::DATE) AS dt,
       body
FROM parsed_logs
