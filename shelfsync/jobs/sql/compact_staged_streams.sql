-- Per staged stream and usable key: the row kept, the last to arrive, and how many there were.
WITH keyed (stream_name, key1, key2, extract_id, src_seq) AS (
    SELECT 'products', product_number, '', extract_id, src_seq FROM products
    UNION ALL
    SELECT 'supplier_agreements', supplier_agreement_number::varchar, '', extract_id, src_seq
    FROM supplier_agreements
    UNION ALL
    SELECT 'product_supplier_agreements', product_number, supplier_agreement_number::varchar,
        extract_id, src_seq
    FROM product_supplier_agreements
    UNION ALL
    SELECT 'product_availability', product_number, warehouse, extract_id, src_seq
    FROM product_availability
    UNION ALL
    SELECT 'customer_orders', order_number, '', extract_id, src_seq FROM customer_orders
    UNION ALL
    SELECT 'purchase_orders', purchase_number, '', extract_id, src_seq FROM purchase_orders
    UNION ALL
    SELECT 'reports_order_rows', order_number, row_position::varchar, extract_id, src_seq
    FROM reports_order_rows
)
SELECT stream_name, key1, key2, max(extract_id) AS extract_id,
    first(src_seq ORDER BY extract_id DESC, src_seq) AS src_seq, max(src_seq) AS last_src_seq,
    count(DISTINCT src_seq) AS records
FROM keyed
WHERE key1 NOT IN ('', 'nan') AND key2 != 'nan'
    AND (key2 != '' OR stream_name != 'product_availability')
GROUP BY stream_name, key1, key2
