-- uses: policy_cases, product_terms
-- The normal tail is Marsaglia's series: a half, less the density times x + x^3/3 + x^5/(3*5) + ...
WITH sized AS (
    SELECT *, 0.2::DOUBLE AS holding_rate, 52 * avg_weekly_demand AS annual_demand,
        round((z * residual_std * sqrt(lead_time_weeks))::DECIMAL(38, 9), 1)::DOUBLE AS safety_stock_units,
        if(unit_cost > 0, round(sqrt(500 * annual_demand / unit_cost)::DECIMAL(38, 9), 1), 0)::DOUBLE AS eoq_units
    FROM policy_cases JOIN product_terms USING (product_id)
), costed AS (
    SELECT *,
        round((avg_weekly_demand * lead_time_weeks + safety_stock_units)::DECIMAL(38, 9), 1)::DOUBLE
            AS reorder_point_units,
        safety_stock_units * unit_cost * holding_rate AS overstock_cost,
        round(overstock_cost::DECIMAL(38, 8), 2) AS holding,
        if(eoq_units > 0, round((50 * annual_demand / eoq_units)::DECIMAL(38, 9), 2), 0) AS ordering,
        safety_stock_units / (residual_std * sqrt(lead_time_weeks)) AS cover
    FROM sized
)
SELECT *, holding::DOUBLE AS annual_holding_cost, ordering::DOUBLE AS annual_order_cost,
    (holding + ordering)::DOUBLE AS total_annual_inventory_cost,
    0.5 - exp(-cover * cover / 2) / sqrt(2 * pi()) * cover
        * list_reduce(generate_series(121, 3, -2)::DOUBLE[], lambda rest, odd: 1 + rest * cover * cover / odd, 1)
        AS stockout_probability
FROM costed
