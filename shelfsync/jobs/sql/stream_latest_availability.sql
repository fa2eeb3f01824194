-- The newest stock row of each product in each configured warehouse.
SELECT product_number, warehouse, src_seq, physical_balance, available_balance_now,
    next_receiving_date AT TIME ZONE 'UTC' AS next_receiving_date, quantity_on_next_receiving,
    change_date AT TIME ZONE 'UTC' AS change_date
FROM product_availability
WHERE product_number NOT IN ('', 'nan') AND warehouse IN ('MAIN', 'NORTH', 'SOUTH')
QUALIFY row_number() OVER (
    PARTITION BY product_number, warehouse ORDER BY change_date DESC NULLS LAST, src_seq DESC) = 1
