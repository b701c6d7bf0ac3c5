WITH texts AS (
    SELECT seq, unnest(json_transform(data, '{
        "id": "VARCHAR", "province_id": "VARCHAR", "order_status": "VARCHAR", "user_id": "VARCHAR",
        "final_total_amount": "VARCHAR", "benefit_reduce_amount": "VARCHAR", "original_total_amount": "VARCHAR",
        "feight_fee": "VARCHAR", "expire_time": "VARCHAR", "create_time": "VARCHAR", "operate_time": "VARCHAR"}'))
    FROM envelopes
    WHERE table_name = 'order_info' AND change_type = 'insert' AND data LIKE '{"%'
), typed AS (
    SELECT seq, order_status,
           TRY_CAST(regexp_extract(COLUMNS('id$'), '^-?[0-9]+(\.0*)?$') AS BIGINT),
           TRY_CAST(floor(TRY_CAST(COLUMNS('_amount$|_fee$') AS DECIMAL(30, 10)) * 100 + 0.5) * 0.01 AS DECIMAL(18, 2)),
           timezone('UTC', try_strptime(COLUMNS('_time$'), '%Y-%m-%d %H:%M:%S'))
    FROM texts
), given AS (
    SELECT seq, list_count([*COLUMNS(* EXCLUDE (seq))]) AS members FROM texts
)
SELECT seq, id, province_id, order_status, user_id, final_total_amount, benefit_reduce_amount, original_total_amount,
       feight_fee, expire_time, create_time, operate_time,
       (members - list_count([id, province_id, user_id]) - list_count([order_status])
                - list_count([final_total_amount, benefit_reduce_amount, original_total_amount, feight_fee])
                - list_count([expire_time, create_time, operate_time]))::INT AS bad_values,
       id IS NOT NULL AND create_time IS NOT NULL AS accepted
FROM typed JOIN given USING (seq)
