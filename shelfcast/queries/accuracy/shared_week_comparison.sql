-- uses: forecast_errors
SELECT *, if(mape_improved < mape_baseline - 1e-6, 'Challenger', 'Incumbent') AS better_model
FROM (
    SELECT product_id, region, count(*) AS n_weeks,
        100 * avg(abs(baseline.residual) / y_true) AS mape_baseline,
        100 * avg(abs(improved.residual) / y_true) AS mape_improved,
        sqrt(avg(baseline.residual ** 2)) AS rmse_baseline,
        sqrt(avg(improved.residual ** 2)) AS rmse_improved
    FROM forecast_errors AS baseline JOIN forecast_errors AS improved USING (product_id, region, week_start, y_true)
    WHERE baseline.model = 'Incumbent' AND improved.model = 'Challenger'
    GROUP BY ALL
)
