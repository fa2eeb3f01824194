-- What each cleaning rule makes of every product record.
WITH typed AS (
    SELECT DISTINCT src_seq, cost, lower(enabled) AS flag, manufacturer_product_number,
        try_cast(regexp_extract(cost, '^-?\d+(\.\d+)?$') AS decimal(18, 6)) AS given,
        try_cast(regexp_replace(regexp_extract(create_date,
            '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?$'),
            'T[\d:.]+$', '\0Z') AS timestamptz) AT TIME ZONE 'UTC' AS created
    FROM products
)
SELECT
    src_seq,
    CASE WHEN given <= 9999999.99 THEN round_even(given::decimal(28, 6) * 100, 0)::bigint * 0.01
        WHEN cost IS NOT NULL THEN 0 END::decimal(18, 2) AS amount,
    coalesce(amount, 0) AS amount_or_zero,
    trunc(amount)::bigint AS whole_amount,
    coalesce(flag IN ('true', '1', 'yes'), false) AS loose_flag,
    CASE flag WHEN 'true' THEN true WHEN 'false' THEN false END AS strict_flag,
    strftime(created, '%Y-%m-%dT%H:%M:%SZ') AS created_text,
    nullif(manufacturer_product_number, '') AS code
FROM typed
