-- Products that chains of shared barcodes or article codes connect.
WITH RECURSIVE current_rows AS (
    SELECT product_number, gtin_number_list, trim(manufacturer, E' \t\r\n') AS maker,
        trim(manufacturer_product_number, E' \t\r\n') AS article
    FROM products
    WHERE product_number NOT IN ('', 'nan')
    QUALIFY row_number() OVER (
        PARTITION BY product_number ORDER BY extract_id DESC, src_seq) = 1
), codes AS (
    SELECT product_number, [trim(piece, E' \t\r\n')] AS code
    FROM current_rows, unnest(string_split(gtin_number_list, ',')) AS pieces (piece)
    WHERE regexp_matches(code[1], '[^0]')
    UNION
    SELECT product_number, [maker, article] FROM current_rows WHERE maker != '' AND article != ''
), reach (product_number, origin) AS (
    SELECT product_number, min(product_number) OVER (PARTITION BY code) FROM codes
    UNION
    SELECT other.product_number, origin
    FROM reach JOIN codes USING (product_number) JOIN codes AS other USING (code)
)
SELECT product_number, min(origin) AS group_key,
    count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY product_number
QUALIFY group_size > 1
