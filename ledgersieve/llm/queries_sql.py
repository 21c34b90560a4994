"""DuckDB reference SQL for the corpus queries, written for clarity rather than scale."""

import string

_LOWER_CASED = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)

NEAREST_EMBEDDINGS = """WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x != 0 FOR x IN embedding])
), distances AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.v, c.v) AS score
    FROM usable AS q JOIN usable AS c ON q.vec_id != c.vec_id AND len(q.v) = len(c.v)
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank,
    vec_id, score
FROM distances QUALIFY rank <= 10
"""

_WORDS = rf"coalesce(regexp_extract_all({_LOWER_CASED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), [])"

BENCHMARK_OVERLAP = f"""WITH items AS (
    SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS width FROM benchmark
), windows AS (
    SELECT item_id, width,
        unnest([
            array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
        ]) AS wording
    FROM items WHERE width > 0
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents)
), stretches AS (
    SELECT doc_id, place, unnest((SELECT list(DISTINCT width) FROM windows)) AS width,
        list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
        ) AS ahead
    FROM words
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
        FROM (SELECT *, array_to_string(ahead[1:width], ' ') AS wording FROM stretches)
        JOIN windows USING (width, wording)
    ) GROUP BY doc_id
)
SELECT doc_id, len({_WORDS}) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= n_words, false) AS contaminated
FROM documents LEFT JOIN hits USING (doc_id)
"""

BENCHMARK_SEARCH = f"""WITH counts AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest({_WORDS}) AS term FROM documents) GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS terms FROM counts
), impacts AS (
    SELECT doc_id, term,
        floor(1000 * ln((2 * documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1))) AS w,
        75 + 25 * sum(tf) OVER (PARTITION BY doc_id) * documents // terms AS m,
        w::BIGINT * (1000000000 * tf // (1000 * tf + 12 * m)) AS impact
    FROM counts, corpus
), asked AS (
    SELECT item_id, text, unnest({_WORDS}) AS term
    FROM (SELECT DISTINCT item_id, text FROM benchmark)
), scores AS (
    SELECT item_id, text, doc_id, sum(impact)::BIGINT AS score
    FROM asked JOIN impacts USING (term) GROUP BY ALL HAVING score > 0
)
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id, text ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores QUALIFY rank <= 20
"""
