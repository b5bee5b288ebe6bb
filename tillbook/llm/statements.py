"""Independent DuckDB SQL reference implementations of selected queries over the corpus tables."""

# Brute force: score every document against every benchmark item that shares a term with it.
BENCHMARK_RANKINGS = r"""
    WITH texts AS (
        SELECT 'document' AS side, doc_id AS id, text FROM documents
        UNION ALL
        SELECT DISTINCT 'item', item_id, text FROM benchmark
    ), terms AS (
        SELECT side, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    ), postings AS (
        SELECT
            id AS doc_id, term, count(*) AS tf,
            sum(count(*)) OVER (PARTITION BY id) AS n,
            count(*) OVER (PARTITION BY term) AS df
        FROM terms
        WHERE side = 'document'
        GROUP BY id, term
    ), corpus AS (
        SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings
    ), scores AS (
        SELECT id AS item_id, doc_id, sum(
            floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
            * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * n_documents // n_terms)))
        )::BIGINT AS score
        FROM terms JOIN postings USING (term), corpus
        WHERE side = 'item'
        GROUP BY ALL
    )
    SELECT
        item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
        doc_id, score
    FROM scores
    WHERE score > 0
    QUALIFY rank <= 20
"""

# Brute force: evaluate every document against every permutation of the filters.
FILTER_INTERACTIONS = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents
    ), failures AS (
        SELECT part, quality = 1 AS good, toxic = 1 AS toxic, concat(
            if(len(words) < 100, 'A', ''),
            if(100 * list_unique(words) < 80 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(text, '[A-Z]')) > 10 * length(text), 'C', ''),
            if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')
        ) AS failed
        FROM (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts)
        LEFT JOIN labels USING (doc_id)
    ), letters AS (
        SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
    ), steps AS (
        SELECT
            a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order,
            unnest([1, 2, 3, 4, 5]) AS step
        FROM letters a, letters b, letters c, letters d, letters e
        WHERE list_unique([a.letter, b.letter, c.letter, d.letter, e.letter]) = 5
    ), passages AS (
        SELECT
            *, contains(failed, filter_order[step]) AS fails,
            translate(failed, left(filter_order, step - 1), '') = failed AS arrives
        FROM failures, steps
    ), counts AS (
        SELECT
            part, filter_order, step,
            count(*) FILTER (arrives AND NOT fails) AS kept,
            count(*) FILTER (arrives AND fails) AS removed,
            count(*) FILTER (fails AND NOT arrives) AS redundant,
            count(*) FILTER (failed = filter_order[step]) AS unique_fails,
            count(*) FILTER (arrives AND fails AND good) AS good_lost,
            count(*) FILTER (arrives AND fails AND toxic) AS toxic_lost
        FROM passages
        GROUP BY part, filter_order, step
    )
    SELECT *, sum(removed) OVER (PARTITION BY part, filter_order[step])::BIGINT AS shapley
    FROM counts
"""
