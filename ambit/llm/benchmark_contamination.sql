WITH texts AS (
    SELECT kind, id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark)
), placed AS (
    SELECT kind, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), onward AS (
    SELECT *, list(word) OVER (PARTITION BY kind, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM placed
), windows AS (
    SELECT id AS item_id, ten AS words FROM onward WHERE kind = 'item' AND len(ten) = least(n_words, 10)
), stretches AS (
    SELECT id, place, ten[1:unnest((SELECT list(DISTINCT len(words)) FROM windows))] AS words
    FROM onward WHERE kind = 'document'
), hits AS (
    SELECT id, item_id, unnest(range(place, place + len(words))) AS place FROM stretches JOIN windows USING (words)
), totals AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (id)
WHERE kind = 'document'
