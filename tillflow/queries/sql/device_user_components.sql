WITH RECURSIVE sign_ins AS MATERIALIZED (
    SELECT DISTINCT common.mid, nullif(common.uid, '') AS uid FROM app_log WHERE common.mid <> ''
), least_reached(mid, identity_mid) USING KEY (mid) AS (
    SELECT DISTINCT mid, mid FROM sign_ins
    UNION ALL
    SELECT far.mid, min(changed.identity_mid)
    FROM least_reached changed
    JOIN sign_ins near ON near.mid = changed.mid
    JOIN sign_ins far ON far.uid = near.uid
    JOIN recurring.least_reached known ON known.mid = far.mid AND changed.identity_mid < known.identity_mid
    GROUP BY far.mid
), sizes AS (
    SELECT identity_mid, count(DISTINCT mid) AS devices, count(DISTINCT uid) AS accounts
    FROM least_reached JOIN sign_ins USING (mid)
    GROUP BY identity_mid
)
SELECT mid, identity_mid, devices, accounts FROM least_reached JOIN sizes USING (identity_mid)
