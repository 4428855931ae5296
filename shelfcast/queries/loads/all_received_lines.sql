-- The first extract and all later ones, in the order in which they are loaded.
SELECT *, dense_rank() OVER (ORDER BY batch_no NULLS FIRST, ingest_seq) AS arrival
FROM (SELECT * FROM raw_orders UNION ALL BY NAME SELECT * FROM later_orders)
