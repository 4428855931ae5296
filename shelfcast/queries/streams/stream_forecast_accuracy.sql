-- uses: forecast_errors
SELECT model, week_start, count(*) AS n_series, 100 * avg(abs(residual) / y_true) AS mape,
    sqrt(avg(residual * residual)) AS rmse, avg(residual) AS bias
FROM forecast_errors
GROUP BY ALL
