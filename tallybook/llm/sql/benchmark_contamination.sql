WITH split AS MATERIALIZED (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), items AS (
    SELECT item_id, words, least(13, len(words)) AS width FROM split
    WHERE item_id IS NOT NULL AND len(words) > 0
), wanted AS (
    SELECT item_id, width, unnest([
        array_to_string(words[i:i + width - 1], ' ')
        FOR i IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM items
), offered AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - width + 1)) AS start, unnest([
        array_to_string(words[i:i + width - 1], ' ')
        FOR i IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM split JOIN (SELECT DISTINCT width FROM items) ON doc_id IS NOT NULL AND width <= len(words)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS words_hit,
        list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
        FROM offered JOIN wanted USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
