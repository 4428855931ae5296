-- uses: naive_holdout, dim_products, forecast_accuracy
SELECT 'backtest' AS origin, product_id, region, category, 'Naive' AS model,
    100 * avg(abs(y_true - y_pred) / y_true) AS mape, sqrt(avg((y_true - y_pred) ** 2)) AS rmse,
    stddev_pop(y_true - y_pred) AS residual_std, train_size, count(*) AS test_size
FROM naive_holdout JOIN dim_products USING (product_id)
GROUP BY ALL
UNION ALL BY NAME
SELECT 'outside' AS origin, * FROM forecast_accuracy
