-- Products whose listed stock differs from that of their latest availability rows.
WITH current_rows AS (
    SELECT product_number, warehouse_stock
    FROM products
    WHERE product_number NOT IN ('', 'nan')
    QUALIFY row_number() OVER (
        PARTITION BY product_number ORDER BY extract_id DESC, src_seq) = 1
), entries AS (
    SELECT product_number, unnest(list_filter(CASE json_type(try_cast(warehouse_stock AS json))
        WHEN 'ARRAY' THEN json_extract(warehouse_stock, '$[*]')
        WHEN 'OBJECT' THEN [warehouse_stock::json]
        ELSE [] END, lambda element: json_type(element) = 'OBJECT')) AS entry
    FROM current_rows
), stock AS (
    SELECT product_number, sum(trunc(
        try_cast(regexp_extract(entry ->> 'availableBalance', '^-?\d+(\.\d+)?$') AS decimal(18, 6))
    ))::bigint AS units
    FROM entries
    WHERE (entry ->> 'warehouse') IN ('MAIN', 'NORTH', 'SOUTH')
    GROUP BY ALL
), listed AS (
    SELECT product_number, greatest(units, 0) AS listed_stock
    FROM current_rows LEFT JOIN stock USING (product_number)
), latest AS (
    SELECT DISTINCT ON (product_number, warehouse) product_number, available_balance_now
    FROM product_availability
    WHERE product_number NOT IN ('', 'nan') AND warehouse IN ('MAIN', 'NORTH', 'SOUTH')
    ORDER BY change_date DESC NULLS LAST, src_seq DESC
), reported AS (
    SELECT product_number, greatest(sum(trunc(available_balance_now)), 0)::bigint AS reported_stock
    FROM latest
    GROUP BY ALL
)
SELECT product_number, listed_stock, reported_stock, listed_stock - reported_stock AS difference
FROM listed FULL JOIN reported USING (product_number)
WHERE listed_stock IS DISTINCT FROM reported_stock
