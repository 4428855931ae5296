-- uses: priced_policies
SELECT *, stockout_probability * 26 * avg_weekly_demand * lead_time_weeks * unit_price * margin_pct AS stockout_cost,
    stockout_cost + overstock_cost AS total_cost
FROM priced_policies
