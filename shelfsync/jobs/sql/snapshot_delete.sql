-- The stored records whose deletion the target has not confirmed.
WITH answers AS (
    SELECT DISTINCT ON (entity, remote_id) entity, remote_id, http_status
    FROM target_replies
    WHERE http_method = 'DELETE'
    ORDER BY reply_seq DESC
), deleted AS (
    SELECT entity, remote_id FROM answers WHERE http_status BETWEEN 200 AND 299 OR http_status = 404
)
SELECT entity, remote_id, target_id
FROM entity_snapshots ANTI JOIN deleted USING (entity, remote_id)
