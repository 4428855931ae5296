-- uses: series_demand_stats
SELECT *, greatest(coalesce(weekly_std, avg_weekly_demand / 4), 0.1) AS residual_std,
    0.95::DOUBLE AS service_level, 1.645::DOUBLE AS z
FROM series_demand_stats
