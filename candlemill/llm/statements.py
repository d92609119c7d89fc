"""Independent DuckDB reference implementations of some of the text queries.

They favor obvious correctness over speed and assume a small corpus with distinct ids.
"""

RANKED_SEARCH_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, 0 AS variant, text FROM documents
    UNION ALL
    SELECT DISTINCT true, item_id, dense_rank() OVER (ORDER BY text), text FROM benchmark
),
terms AS (
    SELECT is_item, id, variant, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
),
asked AS (SELECT DISTINCT id AS item_id, variant, term FROM terms WHERE is_item),
postings AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY doc_id),
norms AS (SELECT doc_id, 10 + (90 * n * count(*) OVER ()) // sum(n) OVER () AS norm FROM lengths),
weights AS (
    SELECT term, floor(
        1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1))
    )::BIGINT AS weight
    FROM postings GROUP BY term
),
scores AS (
    SELECT item_id, variant, doc_id,
        sum(weight * ((1000000000 * tf) // (1000 * tf + 8 * norm)))::BIGINT AS score
    FROM asked JOIN postings USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id, variant ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

INFILLING_SAMPLES_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, sha256(concat('42:', doc_id)) AS digest,
        regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units
    FROM documents
),
drawn AS (
    SELECT *, len(units) AS n,
        [('0x' || substr(digest, 8 * k + 1, 8))::BIGINT FOR k IN range(4)] AS draws
    FROM split
),
parts AS (
    SELECT *, list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts,
        coalesce(array_to_string(units[1:cuts[1]], ''), '') AS prefix,
        coalesce(array_to_string(units[cuts[1] + 1:cuts[2]], ''), '') AS middle,
        coalesce(array_to_string(units[cuts[2] + 1:n], ''), '') AS suffix,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
            WHEN draws[3] % 100 >= 50 THEN 'plain'
            WHEN draws[4] % 100 < 80 THEN 'spm'
            ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
    CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
        ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM parts
"""
