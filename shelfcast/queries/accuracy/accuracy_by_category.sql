-- uses: combined_model_results
SELECT model, category, round(avg(mape)::DECIMAL(38, 10), 1)::DOUBLE AS mean_mape, count(*) AS n_series
FROM combined_model_results
GROUP BY ALL
