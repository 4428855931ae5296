-- uses: dim_products
WITH terms AS (
    SELECT product_id,
        if(isfinite(listed.unit_cost), listed.unit_cost, 20) AS cost,
        if(isfinite(listed.unit_price), listed.unit_price, 1.4 * cost) AS price,
        if(isfinite(listed.margin_pct), listed.margin_pct, 0.30) AS margin,
        coalesce(lead_time_days_min, 7) AS soonest,
        coalesce(lead_time_days_max, 14) AS latest,
        listed.product_id IS NULL AS catalog_missing
    FROM dim_products LEFT JOIN sku_catalog AS listed USING (product_id)
)
SELECT product_id, cost AS unit_cost, price AS unit_price, margin AS margin_pct,
    soonest AS lead_time_days_min, latest AS lead_time_days_max,
    greatest((soonest::BIGINT + latest) / 14, 0.5) AS lead_time_weeks, catalog_missing
FROM terms
