-- Each document's number of four-word shingles, and the least id that links of 0.85 lead to.
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingled AS (
    SELECT DISTINCT doc_id, concat_ws(' ', a, b, c, d) AS shingle
    FROM (SELECT doc_id, generate_subscripts(w, 1) AS place, unnest(w) AS a, unnest(w[2:]) AS b,
                 unnest(w[3:]) AS c, unnest(w[4:]) AS d
          FROM worded)
    WHERE d IS NOT NULL OR place = 1),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingled),
linked AS (
    SELECT x.doc_id AS one, y.doc_id AS other
    FROM sized x JOIN sized y USING (shingle)
    GROUP BY x.doc_id, y.doc_id, x.n, y.n
    HAVING 100 * count(*) >= 85 * (x.n + y.n - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, linked.other FROM reached JOIN linked ON linked.one = reached.other)
SELECT doc_id,
       (SELECT count(*) FROM shingled WHERE shingled.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id
FROM reached
GROUP BY doc_id
