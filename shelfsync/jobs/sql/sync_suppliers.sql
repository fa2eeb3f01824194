-- The agreements that the target must create or update as suppliers.
WITH current_rows AS (
    SELECT
        supplier_agreement_number::varchar AS remote_id,
        left(replace(name, chr(13), ''), 255) AS name,
        coalesce(manufacturing_lead_time, 0)::decimal(28, 6) + coalesce(transport_lead_time, 0)
            + coalesce(customs_lead_time, 0) AS hours,
        if(hours > 0, round_even(hours / 24, 0)::bigint, NULL) AS delivery_time
    FROM supplier_agreements
    WHERE supplier_agreement_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY supplier_agreement_number ORDER BY extract_id DESC, src_seq) = 1
), held AS (
    SELECT
        remote_id,
        target_id,
        if(name IN ('', 'nan', 'None', 'NoneZ'), NULL, name) AS name,
        try_cast(regexp_extract(delivery_time, '^-?\d+(\.\d+)?$') AS decimal(18, 6)) AS days
    FROM entity_snapshots
    WHERE entity = 'suppliers'
)
SELECT remote_id, if(target_id IS NULL, 'create', 'update') AS op, target_id, c.name, delivery_time
FROM current_rows AS c LEFT JOIN held AS h USING (remote_id)
WHERE c.name != '' AND (c.name, delivery_time) IS DISTINCT FROM (h.name, h.days)
