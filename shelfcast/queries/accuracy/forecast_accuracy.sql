-- uses: forecast_errors
SELECT model, product_id, region, category, 100 * avg(abs(residual) / y_true) AS mape,
    sqrt(avg(residual * residual)) AS rmse, stddev_pop(residual) AS residual_std, count(*) AS test_size
FROM forecast_errors
GROUP BY ALL
