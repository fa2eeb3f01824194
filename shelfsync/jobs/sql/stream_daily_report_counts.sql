-- Order line changes per day and warehouse, with copies counted once.
SELECT
    (change_date AT TIME ZONE 'UTC')::date AS report_day,
    coalesce(warehouse, '') AS warehouse,
    count(*) AS records,
    coalesce(sum(quantity), 0)::decimal(28, 6) AS units,
    count(*) FILTER (trim(order_row_status, E' \t\r\n') = 'Cancelled') AS cancelled,
    max(change_date) AT TIME ZONE 'UTC' AS last_change
FROM (SELECT DISTINCT * FROM reports_order_rows)
GROUP BY ALL
