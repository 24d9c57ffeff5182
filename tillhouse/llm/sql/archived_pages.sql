WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           CAST(CAST(unhex(sha1(payload)) AS BIT) AS VARCHAR) AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string([
           substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', CAST('0b' || substr(bits, bit, 5) AS INT) + 1, 1)
           FOR bit IN range(1, 160, 5)
       ], '') AS payload_digest,
       CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM payloads
