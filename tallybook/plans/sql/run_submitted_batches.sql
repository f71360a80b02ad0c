-- uses: batch_outcomes
SELECT batch, input_count, accepted_count, duplicate_count, exception_count, status,
       max(batch) FILTER (status = 'published') OVER (ORDER BY batch) AS active_batch,
       1::BIGINT AS runs
FROM batch_outcomes WHERE input_count > 0
