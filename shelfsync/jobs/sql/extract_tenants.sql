-- The tenants that good replies list, and in which extractions.
WITH final_replies AS (
    SELECT DISTINCT ON (extract_id, tenant_id, flow_id) extract_id, http_status, body
    FROM platform_responses
    WHERE stream_name = 'tenants'
    ORDER BY response_seq DESC
), elements AS (
    SELECT extract_id, unnest(json_extract(try_cast(body AS json), '$[*]')) AS element
    FROM final_replies
    WHERE http_status = 200
)
SELECT element ->> '$' AS tenant_id, min(extract_id) AS first_extract_id,
    max(extract_id) AS last_extract_id, count(DISTINCT extract_id) AS extractions
FROM elements
WHERE json_type(element) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
GROUP BY ALL
