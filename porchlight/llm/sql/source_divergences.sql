WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, text FROM documents
),
occurrences AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM docs
),
vocabulary AS (
    SELECT lang, term, count(*) AS n_of_term FROM occurrences GROUP BY ALL HAVING count(DISTINCT doc) >= 30
),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, n_of_term, coalesce(n, 0) AS n
    FROM sources
    JOIN vocabulary USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM occurrences GROUP BY ALL) USING (lang, source, term)
),
shares AS (
    SELECT
        *,
        1 + 1000000000::HUGEINT * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS p,
        1 + 1000000000::HUGEINT * (n_of_term + 5) // sum(n_of_term + 5) OVER (PARTITION BY lang, source) AS q
    FROM counts
),
distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares AS a JOIN shares AS b USING (lang, term)
    GROUP BY ALL
),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources
    JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT
    lang,
    source,
    part,
    item,
    value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
