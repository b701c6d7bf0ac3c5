SELECT seq, common.mid, common.uid, common.ar, common.ch, common.vc, ts,
       coalesce(start_json <> '', false) AS is_launch
FROM app_log
WHERE common.mid <> '' AND ts BETWEEN 0 AND 4102444799999
