SELECT *, epoch_ms(ts)::DATE AS dt, strftime(epoch_ms(ts), '%H') AS hr, strftime(epoch_ms(ts), '%M') AS mi
FROM usable_logs
WHERE is_launch
