-- Stored buy orders whose lines miss their total, or whose receipts exceed a line.
WITH typed AS (
    SELECT entity, remote_id, target_id, buy_order_id, buy_order_line_id,
        try_cast(regexp_extract(total_value, '^-?\d+(\.\d+)?$') AS decimal(18, 6)) AS total,
        try_cast(regexp_extract(subtotal_value, '^-?\d+(\.\d+)?$') AS decimal(18, 6)) AS subtotal,
        try_cast(regexp_extract(quantity, '^-?\d+(\.\d+)?$') AS decimal(18, 6)) AS units
    FROM entity_snapshots
), lines AS (
    SELECT line.remote_id, line.buy_order_id, line.subtotal, coalesce(line.units, 0) AS asked,
        coalesce(sum(receipt.units), 0) AS got
    FROM typed AS line
    LEFT JOIN typed AS receipt
        ON receipt.entity = 'receiptLines' AND receipt.buy_order_line_id = line.target_id
    WHERE line.entity = 'buyOrderLines'
    GROUP BY ALL
)
SELECT
    head.remote_id,
    coalesce(head.total, 0) AS total_value,
    count(lines.remote_id) AS line_count,
    coalesce(sum(lines.subtotal), 0)::decimal(28, 6) AS lines_value,
    (total_value - lines_value)::decimal(28, 6) AS gap,
    coalesce(sum(asked), 0)::decimal(28, 6) AS ordered,
    coalesce(sum(got), 0)::decimal(28, 6) AS received,
    count(*) FILTER (got > asked) AS over_received
FROM typed AS head LEFT JOIN lines ON lines.buy_order_id = head.target_id
WHERE head.entity = 'buyOrders'
GROUP BY head.remote_id, head.total
HAVING gap != 0 OR over_received > 0
