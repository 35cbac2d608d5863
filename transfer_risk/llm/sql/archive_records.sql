WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY payload) AS response
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || five)::INT]
                        FOR five IN regexp_extract_all(bits, '.{5}')], '') AS payload_digest,
       IF(page_id = response, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to
FROM payloads
