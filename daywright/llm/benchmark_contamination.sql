WITH texts AS (
    SELECT
        *,
        regexp_extract_all(
            translate(concat(text), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT true AS is_item, item_id, text FROM benchmark
        UNION ALL BY NAME
        SELECT false AS is_item, doc_id, text FROM documents
    )
),
item_windows AS (
    SELECT DISTINCT
        item_id::VARCHAR AS item_id,
        least(len(words), 10) AS width,
        unnest([
            array_to_string(words[n:n + 9], ' ') FOR n IN range(1, greatest(len(words) - 8, 2))
        ]) AS phrase
    FROM texts
    WHERE is_item AND len(words) > 0
),
document_windows AS (
    SELECT
        doc_id,
        width,
        unnest(range(1, len(words) - width + 2)) AS place,
        unnest([
            array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)
        ]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM item_windows)
    WHERE NOT is_item
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
        FROM document_windows JOIN item_windows USING (width, phrase)
    )
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
