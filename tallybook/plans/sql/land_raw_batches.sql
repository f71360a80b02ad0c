WITH contents AS (
    SELECT batch, count(*) AS input_count, count(*) - count(raw) AS null_count,
           coalesce(sum(strlen(raw)), 0)::BIGINT AS raw_bytes, list(raw ORDER BY line) AS content
    FROM submitted_batches GROUP BY batch
)
SELECT * EXCLUDE (content), min(batch) OVER (PARTITION BY content) AS same_as, 1::BIGINT AS copies
FROM contents
