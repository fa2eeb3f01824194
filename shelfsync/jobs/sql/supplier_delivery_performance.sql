-- Per agreement: how long its completed orders took, against the days that it states.
WITH current_rows AS (
    SELECT *, try_cast(regexp_replace(regexp_extract(create_date,
        '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?$'),
        'T[\d:.]+$', '\0Z') AS timestamptz) AT TIME ZONE 'UTC' AS placed
    FROM purchase_orders
    WHERE purchase_number NOT IN ('', 'nan')
    QUALIFY row_number() OVER (
        PARTITION BY purchase_number ORDER BY extract_id DESC, src_seq) = 1
), items AS (
    SELECT purchase_number, supplier_agreement_number, placed,
        unnest(list_filter(CASE json_type(try_cast(purchase_rows AS json))
            WHEN 'ARRAY' THEN json_extract(purchase_rows, '$[*]')
            WHEN 'OBJECT' THEN [purchase_rows::json]
            ELSE [] END, lambda element: json_type(element) = 'OBJECT')) AS item
    FROM current_rows
    WHERE trim(status, E' \t\r\n') = 'Received' AND NOT is_open
), leads AS (
    SELECT
        supplier_agreement_number,
        max(try_cast(regexp_replace(regexp_extract(item ->> 'statusChangeDate',
            '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?$'),
            'T[\d:.]+$', '\0Z') AS timestamptz) AT TIME ZONE 'UTC') AS ended,
        (floor(epoch(ended)) - floor(epoch(placed))) / 86400 AS days
    FROM items
    GROUP BY purchase_number, supplier_agreement_number, placed
), terms AS (
    SELECT
        supplier_agreement_number,
        coalesce(manufacturing_lead_time, 0)::decimal(28, 6) + coalesce(transport_lead_time, 0)
            + coalesce(customs_lead_time, 0) AS hours,
        if(hours > 0, round_even(hours / 24, 0)::bigint, NULL) AS stated_days
    FROM supplier_agreements
    WHERE supplier_agreement_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY supplier_agreement_number ORDER BY extract_id DESC, src_seq) = 1
)
SELECT supplier_agreement_number, count(*) AS order_count, avg(days) AS mean_days,
    median(days) AS median_days, max(days) AS max_days, stated_days,
    sum((days > stated_days)::int)::bigint AS late_orders
FROM leads LEFT JOIN terms USING (supplier_agreement_number)
WHERE days >= 0 AND supplier_agreement_number IS NOT NULL
GROUP BY ALL
