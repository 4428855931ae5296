-- The order lines to clean, with their order of arrival.
SELECT *, ingest_seq AS arrival FROM raw_orders
