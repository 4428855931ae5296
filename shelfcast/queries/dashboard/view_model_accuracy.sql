-- uses: model_summary
WITH known (model, note, place) AS (
    VALUES ('Naive', 'Repeats the last training week', 1), ('Incumbent', 'The forecasting system in use today', 2),
        ('Challenger', 'The system proposed to replace it', 3), ('Planner', 'Forecasts entered by hand', 4)
)
SELECT model, mean_mape, median_mape, mean_rmse, vs_naive_improvement_pct, vs_baseline_improvement_pct, n_series,
    coalesce(note, '') AS model_note, coalesce(place, 5) AS model_order
FROM model_summary LEFT JOIN known USING (model)
