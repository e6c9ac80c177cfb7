-- Delivered versions without repeats, numbered and dated.
WITH versions AS (SELECT DISTINCT * FROM claims_master)
SELECT *, CAST((SELECT count(*) FROM versions o WHERE o.claim_id = v.claim_id AND o.loaded_at <= v.loaded_at) AS INTEGER) AS version,
       (SELECT min(loaded_at) FROM versions o WHERE o.claim_id = v.claim_id AND o.loaded_at > v.loaded_at) AS valid_to,
       NOT EXISTS (SELECT 1 FROM versions o WHERE o.claim_id = v.claim_id AND o.loaded_at > v.loaded_at) AS is_current
FROM versions v
