WITH texts AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id AS id, text, false AS is_item FROM documents UNION ALL SELECT item_id, text, true FROM benchmark)
), sized AS (
    SELECT *, least(len(words), 13) AS size FROM texts WHERE is_item AND len(words) > 0
    UNION ALL
    SELECT *, unnest((SELECT list(DISTINCT least(len(words), 13)) FROM texts WHERE is_item AND len(words) > 0))
    FROM texts WHERE NOT is_item
), windows AS (
    SELECT id, is_item, start, size, array_to_string(words[start:start + size - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM sized)
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (
        SELECT own.id, item.id::VARCHAR AS item_id, unnest(range(own.start, own.start + own.size)) AS place
        FROM windows own
        JOIN windows item ON item.passage = own.passage AND item.is_item AND NOT own.is_item
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts
LEFT JOIN hits USING (id)
WHERE NOT is_item
