WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE is_item AND len(words) > 0
), phrases AS (
    SELECT is_item, id, size, place, array_to_string(words[place:place + size - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM worded, sizes)
    WHERE NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT doc.id, CAST(item.id AS VARCHAR) AS item_id,
           unnest(range(doc.place, doc.place + doc.size)) AS place
    FROM phrases AS doc JOIN phrases AS item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id,
       any_value(len(words)) AS n_words,
       count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
