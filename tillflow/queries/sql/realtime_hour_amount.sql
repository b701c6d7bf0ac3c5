SELECT hr,
       (sum(coalesce(final_detail_amount, 0)) FILTER (dt = DATE '2024-01-14'))::DECIMAL(28, 2) AS yesterday,
       (sum(coalesce(final_detail_amount, 0)) FILTER (dt = DATE '2024-01-15'))::DECIMAL(28, 2) AS today
FROM shares
WHERE dt IN (DATE '2024-01-14', DATE '2024-01-15')
GROUP BY hr
