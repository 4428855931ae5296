-- uses: product_lines
WITH months AS (
    SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, sum(revenue) AS earned
    FROM product_lines
    GROUP BY ALL
)
SELECT year, month, round(earned)::DOUBLE AS monthly_revenue, round(earlier)::DOUBLE AS prev_month_revenue,
    round((100 * (earned - earlier) / nullif(earlier, 0))::DECIMAL(38, 11), 1)::DOUBLE AS mom_growth_pct
FROM (SELECT *, lag(earned) OVER (ORDER BY year, month) AS earlier FROM months)
