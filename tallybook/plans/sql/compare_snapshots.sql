-- uses: batch_outcomes, business_results
WITH published AS (
    UNPIVOT (FROM batch_outcomes JOIN business_results USING (batch) WHERE status = 'published')
    ON booked_cents, captured_cents, refunded_cents, net_cents INTO NAME metric VALUE cents
)
SELECT b.batch AS after_batch, metric, a.cents AS before_cents, b.cents AS after_cents,
       b.cents - a.cents AS difference, a.result = b.result AS same_business_result
FROM published a JOIN published b USING (metric) WHERE a.batch = 'b1' AND b.batch <> 'b1'
