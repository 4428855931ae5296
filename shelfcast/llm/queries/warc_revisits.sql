WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), digested AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY payload) AS first_page
    FROM payloads
)
SELECT page_id, payload_bytes,
       array_to_string(list_transform(
           range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * i + 1, 5))::INT + 1]
       ), '') AS payload_digest,
       if(page_id = first_page, 'response', 'revisit') AS record_type,
       nullif(first_page, page_id) AS refers_to
FROM digested
