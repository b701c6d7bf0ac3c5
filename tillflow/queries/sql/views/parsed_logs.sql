WITH checked AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS document FROM log_request
), clocked AS (
    SELECT *, TRY_CAST(regexp_extract(document ->> 'ts', '^[0-9]+$') AS BIGINT) AS reading FROM checked
)
SELECT seq, arrived_at, body, document IS NOT NULL AS well_formed,
       CASE WHEN well_formed THEN coalesce((document ->> 'start') <> '', false) END AS is_launch,
       document ->> '$.common.mid' AS mid, document ->> '$.common.uid' AS uid, document ->> '$.common.ar' AS ar,
       document ->> '$.common.ch' AS ch, document ->> '$.common.vc' AS vc,
       CASE WHEN reading < 4102444800000 THEN reading END AS ts,
       epoch_ms(ts)::DATE AS dt, strftime(epoch_ms(ts), '%H') AS hr, strftime(epoch_ms(ts), '%M') AS mi
FROM clocked
