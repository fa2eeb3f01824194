-- The verdict on every logged reply of the three systems.
SELECT 'commerce' AS side, response_seq AS seq, http_status, CASE
    WHEN http_status IS NULL OR http_status = 429 OR http_status >= 500 THEN 'retry'
    WHEN http_status = 400 AND (
        body ILIKE '%deadlock%' AND body ILIKE '%rerun the transaction%'
        OR body ILIKE '%timeout%' AND (body ILIKE '%expired%' OR body ILIKE '%execution%')
    ) THEN 'retry'
    WHEN http_status >= 400 THEN 'fatal'
    ELSE 'ok' END AS verdict
FROM commerce_responses
UNION ALL
SELECT 'platform', response_seq, http_status, CASE
    WHEN http_status IS NULL OR http_status = 429 OR http_status >= 500 THEN 'retry'
    WHEN http_status IN (400, 404) THEN 'skip'
    WHEN http_status >= 400 THEN 'fatal'
    ELSE 'ok' END
FROM platform_responses
UNION ALL
SELECT 'target', reply_seq, http_status, CASE
    WHEN http_status IN (200, 201, 204) THEN 'ok'
    WHEN http_status = 409 THEN 'tolerated'
    WHEN http_status = 400 AND body LIKE '%is not a valid address%' THEN 'tolerated'
    WHEN http_status = 404 AND (
        http_method = 'DELETE'
        OR (http_method, entity) IN (('POST', 'receiptLines'), ('PATCH', 'supplierProducts'))
    ) THEN 'tolerated'
    ELSE 'retry' END
FROM target_replies
