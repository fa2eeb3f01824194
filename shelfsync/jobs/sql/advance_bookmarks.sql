-- Each stream's bookmark around each extraction, and the records that arrived behind it.
WITH texts (stream_name, extract_id, src_seq, written) AS (
    SELECT 'products', extract_id, src_seq, create_date FROM products
    UNION SELECT 'purchase_orders', extract_id, src_seq, create_date FROM purchase_orders
    UNION SELECT 'customer_orders', extract_id, src_seq, change_date FROM customer_orders
), instants AS (
    SELECT stream_name, extract_id, src_seq, try_cast(regexp_replace(regexp_extract(written,
        '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?$'),
        'T[\d:.]+$', '\0Z') AS timestamptz) AT TIME ZONE 'UTC' AS moment
    FROM texts
    UNION
    SELECT 'product_availability', extract_id, src_seq, change_date AT TIME ZONE 'UTC'
    FROM product_availability
    UNION
    SELECT 'reports_order_rows', extract_id, src_seq, change_date AT TIME ZONE 'UTC'
    FROM reports_order_rows
), marks AS (
    SELECT stream_name, extract_id,
        max(max(moment)) OVER (PARTITION BY stream_name ORDER BY extract_id) AS bookmark
    FROM instants
    GROUP BY stream_name, extract_id
), steps AS (
    SELECT *, lag(bookmark) OVER (PARTITION BY stream_name ORDER BY extract_id) AS previous
    FROM marks
)
SELECT stream_name, extract_id, count(*) AS records, previous, bookmark,
    count(*) FILTER (moment < previous) AS behind
FROM instants JOIN steps USING (stream_name, extract_id)
GROUP BY ALL
