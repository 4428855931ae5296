-- uses: model_summary
SELECT model, mean_mape, n_series, vs_naive_improvement_pct, vs_baseline_improvement_pct
FROM model_summary
ORDER BY mean_mape, list_position(['Naive', 'Incumbent', 'Challenger', 'Planner'], model) NULLS LAST, model
LIMIT 1
