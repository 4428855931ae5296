-- The archived lines that are neither empty nor headers, cut into fields and checked.
WITH cut AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1) AS pieces
    FROM order_csv_lines
    WHERE line_text <> ''
), unquoted AS (
    SELECT *, [nullif(if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), piece), '') FOR piece IN pieces] AS field
    FROM cut
)
SELECT file_name, line_id, line_text, field,
    len(field) = 29 AND array_to_string(pieces, ',') = line_text AND list_bool_and([
        text IS NULL OR CASE
            WHEN place IN (3, 4) THEN try_cast(text[:10] AS DATE) IS NOT NULL AND text NOT LIKE '0000%'
                AND regexp_full_match(text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            WHEN place IN (1, 2, 16) THEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS BIGINT) IS NOT NULL
            WHEN place IN (7, 8, 9, 26, 27, 28, 29)
                THEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS INT) IS NOT NULL
            WHEN place BETWEEN 13 AND 22
                THEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)')
                    AND coalesce(isfinite(try_cast(text AS DOUBLE)), false)
            ELSE true
        END
        FOR text, place IN field
    ]) AS well_formed
FROM unquoted
WHERE field[1] IS DISTINCT FROM 'order_id'
