"""DuckDB reference queries for corpus jobs expressible in SQL, without hash lookups or pruning."""

_LOWERCASE_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_HITS_SQL = f"""
    WITH docs AS (SELECT doc_id, {_LOWERCASE_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item, {_LOWERCASE_WORDS_SQL} AS words,
                     least(len(words), 13) AS n FROM benchmark),
    known AS (SELECT item, n, unnest([array_to_string(words[i:i + n - 1], ' ')
                                      FOR i IN range(1, len(words) - n + 2)]) AS phrase
              FROM items WHERE n > 0),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM docs),
    ahead AS (SELECT doc_id, start, list(word) OVER (PARTITION BY doc_id ORDER BY start
                     ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words FROM placed),
    phrases AS (SELECT doc_id, start, n, array_to_string(words[1:n], ' ') AS phrase
                FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM known)) AS n FROM ahead)),
    hits AS (SELECT doc_id, item, unnest(range(start, start + n)) AS place
             FROM phrases JOIN known USING (n, phrase))
    SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words"""

SUBSTRING_DEDUP_SQL = r"""
    WITH docs AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
                  FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place,
                      len(words) AS n FROM docs),
    phrases AS (SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                          ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS phrase FROM placed),
    starts AS (SELECT *, place + 35 <= n AND count(*) OVER (PARTITION BY phrase) > 1 AS repeats
               FROM phrases),
    marked AS (SELECT doc_id, word, place, bool_or(repeats) OVER (PARTITION BY doc_id
                      ORDER BY place ROWS 34 PRECEDING) AS removed FROM starts)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
               AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

TOP_INNER_PRODUCTS_SQL = """
    WITH usable AS (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
              AND len([x FOR x IN embedding IF x != 0]) > 0),
    products AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector) AS score
        FROM usable q JOIN usable c ON len(q.vector) = len(c.vector) AND q.vec_id != c.vec_id
        WHERE q.vec_id % 20 = 0)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT
               AS rank, vec_id, score
    FROM products QUALIFY rank <= 20"""
