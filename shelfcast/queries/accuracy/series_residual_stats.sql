-- uses: forecast_errors
SELECT model, product_id, region, stddev_samp(residual) AS residual_std, avg(abs(residual)) AS mae, count(*) AS n_weeks
FROM forecast_errors
GROUP BY ALL
