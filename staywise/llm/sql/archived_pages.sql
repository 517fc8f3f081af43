-- What the archives hold for each page. A payload of 1000 bytes or more is stored once, with its largest page id.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           if(strlen(html) >= 1000, nullif(max(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
