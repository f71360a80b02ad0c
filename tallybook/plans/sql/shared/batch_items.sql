SELECT batch, line, raw FROM submitted_batches
