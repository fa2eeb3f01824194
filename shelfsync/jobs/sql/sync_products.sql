-- The products that the target must create or update.
WITH current_rows AS (
    SELECT *, try_cast(regexp_extract(cost, '^-?\d+(\.\d+)?$') AS decimal(18, 6)) AS amount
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
), mapped AS (
    SELECT
        product_number AS remote_id,
        left(replace(product_name, chr(13), ''), 255) AS name,
        if(trim(gtin_number_list, E' \t\r\n') != '', left(gtin_number_list, 50), NULL) AS ean_code,
        if(trim(manufacturer_product_number, E' \t\r\n') != '',
            left(manufacturer_product_number, 100), NULL) AS article_code,
        if(amount BETWEEN 0 AND 9999999.99,
            round_even(amount * 100, 0)::bigint * 0.01, 0)::decimal(18, 2) AS price,
        if(lower(enabled) IN ('true', '1', 'yes'), 'enabled', 'disabled') AS status,
        if(units BETWEEN 0 AND 9999999, units, 0) AS stock_level
    FROM current_rows LEFT JOIN stock USING (product_number)
), held AS (
    SELECT
        remote_id,
        target_id,
        if(name IN ('', 'nan', 'None', 'NoneZ'), NULL, name) AS name,
        if(ean_code IN ('', 'nan', 'None', 'NoneZ'), NULL, ean_code) AS ean_code,
        if(article_code IN ('', 'nan', 'None', 'NoneZ'), NULL, article_code) AS article_code,
        try_cast(regexp_extract(price, '^-?\d+(\.\d+)?$') AS decimal(18, 6)) AS price,
        status,
        try_cast(regexp_extract(stock_level, '^-?\d+(\.\d+)?$') AS decimal(18, 6)) AS stock_level
    FROM entity_snapshots
    WHERE entity = 'products'
)
SELECT remote_id, if(target_id IS NULL, 'create', 'update') AS op, target_id,
    m.name, m.ean_code, m.article_code, m.price, m.status, m.stock_level
FROM mapped AS m LEFT JOIN held AS h USING (remote_id)
WHERE m.name != '' AND if(target_id IS NULL, m.status = 'enabled',
    (m.name, m.ean_code, m.article_code, m.price, m.status, m.stock_level) IS DISTINCT FROM
    (h.name, h.ean_code, h.article_code, h.price, h.status, h.stock_level))
