-- Demand per product and day, and over the 28 days that end with it.
WITH states AS (
    SELECT order_number, order_row_status, product_number, quantity,
        (min(change_date) OVER line AT TIME ZONE 'UTC')::date AS demand_day
    FROM reports_order_rows
    WHERE order_number NOT IN ('', 'nan')
    WINDOW line AS (PARTITION BY order_number, coalesce(row_position, 0))
    QUALIFY row_number() OVER (line ORDER BY change_date DESC, src_seq DESC) = 1
), daily AS (
    SELECT product_number, demand_day, count(*) AS order_lines,
        count(DISTINCT order_number) AS order_count,
        coalesce(sum(quantity), 0)::decimal(28, 6) AS units
    FROM states
    WHERE trim(order_row_status, E' \t\r\n') IS DISTINCT FROM 'Cancelled'
        AND product_number NOT IN ('', 'nan')
    GROUP BY ALL
)
SELECT *, sum(units) OVER (
    PARTITION BY product_number ORDER BY demand_day
    RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW)::decimal(28, 6) AS units_28d
FROM daily
