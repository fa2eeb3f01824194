-- Stored links to a parent that no snapshot holds.
WITH links (entity, parent_entity) AS (
    VALUES ('supplierProducts', 'products'), ('supplierProducts', 'suppliers'),
        ('buyOrders', 'suppliers'), ('buyOrderLines', 'buyOrders'), ('buyOrderLines', 'products'),
        ('receiptLines', 'buyOrderLines')
), pointers AS (
    SELECT entity, remote_id, parent_entity, target_id, CASE parent_entity
        WHEN 'products' THEN product_id
        WHEN 'suppliers' THEN supplier_id
        WHEN 'buyOrders' THEN buy_order_id
        ELSE buy_order_line_id END AS parent_id
    FROM entity_snapshots JOIN links USING (entity)
)
SELECT *
FROM pointers
ANTI JOIN entity_snapshots AS held ON held.entity = parent_entity AND held.target_id = parent_id
