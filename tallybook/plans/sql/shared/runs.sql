SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at,
                  make_timestamp(epoch_us(updated_at)) AS updated_at),
       status = 'published' AND row_number() OVER (
           PARTITION BY status ORDER BY updated_at DESC, run_id DESC) = 1 AS is_active
FROM run_history
