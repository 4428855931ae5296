-- uses: checked_lines
SELECT ingest_seq, order_item_id, product_id, coalesce(reason, 'duplicate') AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id, reason ORDER BY arrival) AS sending FROM checked_lines)
WHERE reason IS NOT NULL OR sending > 1
