-- uses: numbered_weeks
SELECT product_id, region, test.week_start, (test.position - test.train_size)::INT AS step, test.train_size,
    test.total_quantity AS y_true, origin.total_quantity::DOUBLE AS y_pred
FROM numbered_weeks AS test JOIN numbered_weeks AS origin USING (product_id, region)
WHERE test.position > test.train_size AND origin.position = origin.train_size
