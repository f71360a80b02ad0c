-- uses: feed_items AS items, judged, findings
WITH lines AS (SELECT code, severity, line, count(*) AS n FROM findings GROUP BY ALL),
codes AS (
    SELECT code, severity, sum(n)::BIGINT AS exceptions, count(line) AS lines,
           coalesce(sum(booked + captured + refunded), 0)::BIGINT AS cents, min(line) AS first_line
    FROM lines LEFT JOIN judged USING (line) GROUP BY ALL
)
SELECT codes.*, raw AS first_raw FROM codes LEFT JOIN items ON line = first_line
