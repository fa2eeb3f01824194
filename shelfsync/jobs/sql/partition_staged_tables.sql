-- The records and extractions of each staged stream per UTC day of change.
WITH records (stream_name, extract_id, src_seq, changed) AS (
    SELECT 'customer_orders', extract_id, src_seq, try_cast(regexp_replace(regexp_extract(
        change_date, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?$'),
        'T[\d:.]+$', '\0Z') AS timestamptz)
    FROM customer_orders
    UNION SELECT 'product_availability', extract_id, src_seq, change_date FROM product_availability
    UNION SELECT 'reports_order_rows', extract_id, src_seq, change_date FROM reports_order_rows
    UNION SELECT 'products', extract_id, src_seq, NULL FROM products
    UNION SELECT 'purchase_orders', extract_id, src_seq, NULL FROM purchase_orders
    UNION SELECT 'supplier_agreements', extract_id, src_seq, NULL FROM supplier_agreements
    UNION SELECT 'product_supplier_agreements', extract_id, src_seq, NULL
    FROM product_supplier_agreements
)
SELECT stream_name, CAST(changed AT TIME ZONE 'UTC' AS date) AS change_day, count(*) AS records,
    count(DISTINCT extract_id) AS extractions
FROM records
GROUP BY ALL
