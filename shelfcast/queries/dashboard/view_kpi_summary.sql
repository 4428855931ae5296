-- uses: impact_summary, model_summary
SELECT
    unnest(['Total Annual Savings', 'Overstock Cost Savings', 'Stockout Cost Savings', 'Baseline Annual Inv. Cost',
        'Improved Annual Inv. Cost']) AS kpi,
    unnest([total_annual_savings, overstock_savings, stockout_savings, total_cost_baseline,
        total_cost_improved]) AS value,
    'currency' AS format,
    unnest([printf('%.1f%% cost reduction', savings_pct), 'Lower safety stock from better forecasting',
        'Fewer lost sales events', 'Using Incumbent', 'Using Challenger']) AS note
FROM impact_summary
UNION ALL
SELECT 'MAPE Improvement vs ' || model,
    round((100 * (mean_mape - best) / nullif(mean_mape, 0))::DECIMAL(38, 10), 1)::DOUBLE,
    'percent', printf('%s: %.1f%% → Best: %.1f%%', model, mean_mape, best)
FROM (SELECT *, min(mean_mape) OVER () AS best FROM model_summary)
WHERE model IN ('Naive', 'Incumbent')
