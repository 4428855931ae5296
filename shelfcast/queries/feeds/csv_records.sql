-- uses: csv_fields
-- The well-formed archived records in their declared types, with their order of arrival.
SELECT try_cast(field[1] AS BIGINT) AS order_id,
    try_cast(field[2] AS BIGINT) AS order_item_id,
    try_cast(field[3][:10] AS DATE) AS order_date,
    try_cast(field[4][:10] AS DATE) AS shipping_date,
    field[5] AS order_status,
    field[6] AS shipping_mode,
    try_cast(field[7] AS INT) AS days_for_shipping_real,
    try_cast(field[8] AS INT) AS days_for_shipment_scheduled,
    try_cast(field[9] AS INT) AS late_delivery_risk,
    field[10] AS product_id,
    field[11] AS product_name,
    field[12] AS category,
    try_cast(field[13] AS DOUBLE) AS unit_price,
    try_cast(field[14] AS DOUBLE) AS unit_cost,
    try_cast(field[15] AS DOUBLE) AS margin_pct,
    try_cast(field[16] AS BIGINT) AS order_item_quantity,
    try_cast(field[17] AS DOUBLE) AS order_item_discount_rate,
    try_cast(field[18] AS DOUBLE) AS order_item_product_price,
    try_cast(field[19] AS DOUBLE) AS order_item_total,
    try_cast(field[20] AS DOUBLE) AS order_item_profit_ratio,
    try_cast(field[21] AS DOUBLE) AS benefit_per_order,
    try_cast(field[22] AS DOUBLE) AS sales,
    field[23] AS region,
    field[24] AS market,
    field[25] AS customer_segment,
    try_cast(field[26] AS INT) AS year,
    try_cast(field[27] AS INT) AS month,
    try_cast(field[28] AS INT) AS week,
    try_cast(field[29] AS INT) AS day_of_week,
    file_name,
    row_number() OVER (ORDER BY file_name, line_id) AS arrival
FROM csv_fields
WHERE well_formed
