-- The words of each document that lie in ten consecutive words of an item, or in a shorter item.
WITH
texts AS (
    SELECT is_item, id, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS w
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL
          SELECT true, item_id, text FROM benchmark)),
widths AS (SELECT DISTINCT least(len(w), 10) AS width FROM texts WHERE is_item AND len(w) > 0),
phrases AS (
    SELECT is_item, id, width, unnest(range(1, len(w) - width + 2)) AS start,
           unnest([array_to_string(w[i : i + width - 1], ' ')
                   FOR i IN range(1, len(w) - width + 2)]) AS phrase
    FROM texts JOIN widths ON NOT is_item OR width = least(len(w), 10)),
hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id,
           unnest(range(doc.start, doc.start + doc.width)) AS place
    FROM phrases doc JOIN phrases item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item),
findings AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits
    GROUP BY id)
SELECT id AS doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN findings USING (id)
WHERE NOT is_item
