WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS hex_digest,
        max(page_id) OVER (PARTITION BY payload) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes,
    -- Five hex digits are four base32 digits.
    array_to_string(list_transform(range(32), lambda digit: substr(
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
        1 + ((('0x' || substr(hex_digest, digit // 4 * 5 + 1, 5))::BIGINT >> (15 - digit % 4 * 5)) & 31),
        1)), '') AS payload_digest,
    CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
