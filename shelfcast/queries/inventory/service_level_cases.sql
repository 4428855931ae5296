-- uses: policy_inputs
SELECT *, unnest([90, 95, 98, 99]) AS service_level_pct, unnest([1.28, 1.645, 2.054, 2.326])::DOUBLE AS z
FROM policy_inputs
