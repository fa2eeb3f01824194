-- Link keys that occur exactly once in the newest listing and the snapshot together.
WITH sides AS (
    SELECT DISTINCT product_number || '_' || supplier_agreement_number AS remote_id,
        'incoming' AS side, src_seq, NULL::bigint AS target_id
    FROM product_supplier_agreements
    WHERE extract_id = (SELECT max(extract_id) FROM product_supplier_agreements)
        AND product_number NOT IN ('', 'nan') AND supplier_agreement_number IS NOT NULL
    UNION ALL
    SELECT remote_id, 'snapshot', NULL, target_id
    FROM entity_snapshots
    WHERE entity = 'supplierProducts'
)
SELECT * FROM sides QUALIFY count(*) OVER (PARTITION BY remote_id) = 1
