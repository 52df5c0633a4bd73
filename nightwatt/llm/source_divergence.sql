WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents
),
words AS (
    SELECT doc_id, lang, source, translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
    FROM (SELECT doc_id, lang, source,
                 unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs)
),
kept AS (
    SELECT lang, term, count(*) AS lang_count FROM words GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 3
),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT g.lang, g.source, k.term, k.lang_count, coalesce(n.count, 0) AS count
    FROM groups g JOIN kept k USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS count FROM words GROUP BY ALL) n USING (lang, source, term)
),
shares AS (
    SELECT lang, source, term, count,
           1 + (1000000000::HUGEINT * (count + 1)) // (sum(count) OVER g + count(*) OVER g) AS p,
           1 + (1000000000::HUGEINT * (lang_count + 1)) // (sum(lang_count) OVER g + count(*) OVER g) AS q
    FROM counts WINDOW g AS (PARTITION BY lang, source)
),
pairs AS (
    SELECT a.lang, a.source, b.source AS item, coalesce(v.value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN (SELECT x.lang, x.source, y.source AS item, sum(((x.p - y.p) * (x.p - y.p)) // y.p) AS value
               FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term GROUP BY ALL) v
      ON v.lang = a.lang AND v.source = a.source AND v.item = b.source
),
terms AS (
    SELECT lang, source, term AS item, ((p - q) * (p - q)) // q AS value FROM shares WHERE count > 0 AND p > q
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
    FROM (SELECT lang, source, 'pair' AS part, item, value FROM pairs
          UNION ALL SELECT lang, source, 'term', item, value FROM terms)
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE part = 'pair' OR rank <= 200
