-- Current purchase orders that carry the target's marker.
WITH current_rows AS (
    SELECT purchase_number, purchase_rows,
        external_order_number ILIKE '%restockbot%' AS in_number,
        reference ILIKE '%restockbot%' AS in_reference
    FROM purchase_orders
    WHERE purchase_number NOT IN ('', 'nan')
    QUALIFY row_number() OVER (
        PARTITION BY purchase_number ORDER BY extract_id DESC, src_seq) = 1
)
SELECT
    purchase_number,
    if(in_number, if(in_reference, 'both', 'external_order_number'), 'reference') AS matched_in,
    len(list_filter(CASE json_type(try_cast(purchase_rows AS json))
        WHEN 'ARRAY' THEN json_extract(purchase_rows, '$[*]')
        WHEN 'OBJECT' THEN [purchase_rows::json]
        ELSE [] END, lambda element: json_type(element) = 'OBJECT'))::int AS item_count,
    purchase_number IN (
        SELECT remote_id FROM entity_snapshots WHERE entity = 'buyOrders') AS already_sent
FROM current_rows
WHERE in_number OR in_reference
