-- The sell orders that the target must delete, create or update.
WITH mapped AS (
    SELECT
        order_number AS remote_id,
        date_trunc('second', try_cast(regexp_replace(regexp_extract(order_date,
            '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?$'),
            'T[\d:.]+$', '\0Z') AS timestamptz) AT TIME ZONE 'UTC') AS placed,
        date_trunc('second', try_cast(regexp_replace(regexp_extract(change_date,
            '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?$'),
            'T[\d:.]+$', '\0Z') AS timestamptz) AT TIME ZONE 'UTC') AS changed,
        try_cast(regexp_extract(total_price, '^-?\d+(\.\d+)?$') AS decimal(18, 6)) AS amount,
        if(amount <= 9999999.99,
            round_even(amount::decimal(28, 6) * 100, 0)::bigint * 0.01, 0) AS total_value,
        trim(order_status, E' \t\r\n') AS status,
        if(status IN ('Delivered', 'Invoiced', 'Completed', 'FullyDelivered'),
            changed, NULL) AS completed,
        status IS NOT DISTINCT FROM 'Cancelled' AND changed IS NOT NULL AS cancelled
    FROM customer_orders
    WHERE order_number NOT IN ('', 'nan')
    QUALIFY row_number() OVER (
        PARTITION BY order_number ORDER BY extract_id DESC, src_seq) = 1
), held AS (
    SELECT
        remote_id,
        target_id,
        try_cast(regexp_replace(regexp_extract(placed,
            '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?$'),
            'T[\d:.]+$', '\0Z') AS timestamptz) AT TIME ZONE 'UTC' AS placed,
        try_cast(regexp_extract(total_value, '^-?\d+(\.\d+)?$') AS decimal(18, 6)) AS total_value,
        try_cast(regexp_replace(regexp_extract(completed,
            '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?$'),
            'T[\d:.]+$', '\0Z') AS timestamptz) AT TIME ZONE 'UTC' AS completed
    FROM entity_snapshots
    WHERE entity = 'sellOrders'
)
SELECT
    remote_id,
    CASE WHEN cancelled THEN 'delete' WHEN target_id IS NULL THEN 'create' ELSE 'update' END AS op,
    target_id,
    m.placed,
    m.total_value::decimal(18, 2) AS total_value,
    m.completed
FROM mapped AS m LEFT JOIN held AS h USING (remote_id)
WHERE m.placed IS NOT NULL AND if(cancelled, target_id IS NOT NULL,
    (m.placed, m.total_value, m.completed) IS DISTINCT FROM (h.placed, h.total_value, h.completed))
