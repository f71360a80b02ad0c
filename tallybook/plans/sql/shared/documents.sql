-- Each of `items` with `doc`, its JSON if it is an object. DuckDB also takes NaN, Infinity,
-- trailing commas and repeated keys, so those are ruled out by hand.
WITH lenient AS (
    SELECT *, CASE WHEN json_valid(raw) THEN if(json_type(raw) = 'OBJECT', raw, NULL) END AS text
    FROM items
), repeats AS (
    SELECT batch, line, count(*) > count(DISTINCT (parent, key)) AS repeats_key
    FROM lenient, json_tree(text) GROUP BY ALL
)
SELECT batch, line, raw,
       if(repeats_key OR regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'),
                                        '(?i)nan|inf|,\s*[\]}]'), NULL, text) AS doc
FROM lenient LEFT JOIN repeats USING (batch, line)
