"""Shared common table expression (CTE) builders for the DuckDB reference queries.

This module does not import the Spark code, so every rule is implemented independently, including
the stemmer and the hash function.
"""

from __future__ import annotations

CLASSIFIERS = "('nb', 'sgd', 'perceptron', 'pa')"
LABELLED = "sentiment IN (0, 4)"
CUSTOM_STOP_WORDS = (
    "SELECT lower(trim(word, ' ')) FROM stop_words WHERE word IS NOT NULL"
)

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x{85}\pZ]+"
CLEANING_RULES = (
    (f"^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$", ""),
    (r"http[^ \t-\r]+", ""),
    (r"@\w+", ""),
    ("#", ""),
    ("RT", ""),
    (":", " "),
    (r"\W", " "),
    ("[0-9]", ""),
    (r"\b[A-Za-z]\b", ""),
    (r"\b[aptsnAPTSNR][mhtdMHTD]\b", ""),
    (" +", " "),
    ("^ | $", ""),
)

CURRENT_SAVES = """current_saves AS (
    SELECT * FROM model_saves WHERE complete
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY saved_at DESC, save_id DESC) = 1)"""

CONFUSION_COUNTS = """count(*) FILTER (sentiment = 0 AND prediction = 0) AS n00,
    count(*) FILTER (sentiment = 0 AND prediction = 4) AS n04,
    count(*) FILTER (sentiment = 4 AND prediction = 0) AS n40,
    count(*) FILTER (sentiment = 4 AND prediction = 4) AS n44"""

ACCURACY = """count(*) AS tested, count(*) FILTER (prediction = sentiment) AS correct,
    correct / tested AS accuracy"""

_NUM_CLASSES_PRESENT = "((n00 + n04 + n40 > 0)::INT + (n44 + n04 + n40 > 0)::INT)"
MACRO_METRICS = f"""
    (n00 / greatest(n00 + n40, 1) + n44 / greatest(n44 + n04, 1)) / {_NUM_CLASSES_PRESENT} AS macro_precision,
    (n00 / greatest(n00 + n04, 1) + n44 / greatest(n44 + n40, 1)) / {_NUM_CLASSES_PRESENT} AS macro_recall,
    (2 * n00 / greatest(2 * n00 + n04 + n40, 1) + 2 * n44 / greatest(2 * n44 + n04 + n40, 1))
        / {_NUM_CLASSES_PRESENT} AS macro_f1,
    (n00 + n44) / (n00 + n04 + n40 + n44) AS accuracy"""


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final ``SELECT``."""
    return "WITH " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def clean_text_sql(expr: str, rules=CLEANING_RULES) -> str:
    """Return a SQL expression that applies the cleaning rules to ``expr``."""
    for pattern, replacement in rules:
        expr = f"regexp_replace({expr}, '{pattern}', '{replacement}', 'g')"
    return expr


def tweets(name: str, condition: str = "true") -> str:
    """Build the ``<name>`` CTE: non-null tweets from ``<name>_tweets``, with an ``id`` column."""
    return f"""{name} AS (
        SELECT tweet_id AS id, * FROM {name}_tweets WHERE tweet IS NOT NULL AND {condition})"""


def records(name: str, condition: str = "true", seconds: int = 5) -> str:
    """Build a feed's CTEs: ``<name>_pieces``, ``<name>_records`` (all) and ``<name>`` (valid)."""
    return rf"""{name}_pieces AS (
        SELECT line_id, piece::INT AS piece,
               floor(epoch_us(received_at) / {seconds}e6)::BIGINT AS batch_id, content
        FROM (SELECT *, unnest(parts) AS content, generate_subscripts(parts, 1) AS piece
              FROM (SELECT DISTINCT line_id, received_at, split(payload, chr(10)) AS parts
                    FROM {name}_lines))
        WHERE regexp_matches(content, '[^ \t\r]')),
    {name}_envelopes AS MATERIALIZED (
        SELECT line_id, piece, batch_id,
               CASE WHEN json_type(TRY_CAST(content AS JSON)) = 'OBJECT'
                    THEN content::JSON::MAP(VARCHAR, JSON) END AS envelope
        FROM {name}_pieces),
    {name}_fields AS MATERIALIZED (
        SELECT line_id, piece, batch_id, key AS record_key,
               CASE WHEN json_type(value) = 'OBJECT' THEN value::MAP(VARCHAR, JSON) END AS fields,
               list_sort(map_keys(fields)) AS names,
               fields[names[1]] AS label, fields[names[2]] AS text
        FROM (SELECT line_id, piece, batch_id, unnest(map_keys(envelope)) AS key,
                     unnest(map_values(envelope)) AS value
              FROM {name}_envelopes)),
    {name}_records AS MATERIALIZED (
        SELECT *, CASE WHEN names[2] IS NULL THEN 'bad_record'
                       WHEN regexp_full_match(label ->> '$', '-?[0-9]{{1,9}}') IS NOT TRUE
                           THEN 'bad_label'
                       WHEN json_type(text) IS DISTINCT FROM 'VARCHAR' THEN 'bad_text'
                  END AS reason
        FROM {name}_fields),
    {name} AS MATERIALIZED (
        SELECT row_number() OVER () AS id, * FROM (
            SELECT line_id, piece, record_key, batch_id,
                   TRY_CAST(label ->> '$' AS INT) AS sentiment,
                   {clean_text_sql("text ->> '$'", CLEANING_RULES[:1])} AS tweet
            FROM {name}_records WHERE reason IS NULL)
        WHERE {condition})"""


def tokenize_sql(name: str) -> str:
    """Tokenize ``<name>`` into the CTEs ``<name>_tokens`` (lists) and ``<name>_words`` (stems)."""
    contractions = "('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna')"
    return f"""{name}_tokens AS MATERIALIZED (
        SELECT id, flatten([CASE WHEN lower(w) IN {contractions} THEN [w[:3], w[4:]] ELSE [w] END
                            FOR w IN split({clean_text_sql("tweet")}, ' ') IF w != '']) AS tokens
        FROM {name}),
    {name}_uses AS MATERIALIZED (
        SELECT id, generate_subscripts(tokens, 1) AS place, lower(unnest(tokens)) AS token
        FROM {name}_tokens),
    {name}_words AS MATERIALIZED (
        SELECT * FROM {name}_uses JOIN ({_stem_sql(f"{name}_uses")}) USING (token))"""


def vectors(
    name: str,
    variant: str = "",
    word: str = "stem",
    stop_list: str = "'english'",
    bits: int = 20,
) -> str:
    """Build CTEs ``<name><variant>_terms`` and ``<name><variant>_vectors`` from ``<name>_words``."""
    return f"""{name}{variant}_terms AS MATERIALIZED (
        SELECT id, term, (hash % {2**bits})::INT AS feature, count(*) AS occurrences
        FROM {name}_words
        JOIN ({_murmur3_sql(f"SELECT DISTINCT {word} AS term FROM {name}_words")}) ON term = {word}
        WHERE length(term) > 1 AND term NOT IN ({stop_list})
        GROUP BY ALL),
    {name}{variant}_vectors AS MATERIALIZED (
        SELECT *, occurrences / sqrt(sum(occurrences ** 2) OVER (PARTITION BY id)) AS weight
        FROM (SELECT id, feature, sum(occurrences)::BIGINT AS occurrences
              FROM {name}{variant}_terms GROUP BY ALL))"""


def vectorize_sql(source_cte: str, name: str) -> str:
    """Append the tokenization and vector CTEs to ``source_cte``, which defines ``<name>``."""
    return ",\n".join([source_cte, tokenize_sql(name), vectors(name)])


def scored(
    name: str,
    saves_table: str = "current_saves",
    weights_table: str = "model_weights",
    variant: str = "",
    alpha: str = "0.1",
    bits: int = 20,
) -> str:
    """Build ``scored<variant>``, which scores ``<name>`` with each classifier in ``saves_table``."""
    return f"""slots{variant} AS MATERIALIZED (
        SELECT save_id, feature, coalesce(sum(weight) FILTER (slot = 0), 0) AS w0,
               coalesce(sum(weight) FILTER (slot = 1), 0) AS w1
        FROM {weights_table} GROUP BY ALL),
    scorers{variant} AS MATERIALIZED (
        SELECT s.*, {alpha}::DOUBLE AS smoothing,
               coalesce(t0, 0) + smoothing * {2**bits} AS mass0,
               coalesce(t1, 0) + smoothing * {2**bits} AS mass1
        FROM {saves_table} s
        LEFT JOIN (SELECT save_id, sum(w0) AS t0, sum(w1) AS t1 FROM slots{variant} GROUP BY ALL)
            USING (save_id)
        WHERE model IN {CLASSIFIERS}),
    products{variant} AS (
        SELECT save_id, id,
               coalesce(sum(weight * CASE WHEN model = 'nb'
                   THEN ln((coalesce(w1, 0) + smoothing) / mass1)
                        - ln((coalesce(w0, 0) + smoothing) / mass0)
                   ELSE w0 END), 0) AS product
        FROM (SELECT id, feature, weight,
                     unnest((SELECT list(save_id) FROM scorers{variant})) AS save_id
              FROM {name} LEFT JOIN {name}{variant}_vectors USING (id))
        JOIN scorers{variant} USING (save_id)
        LEFT JOIN slots{variant} USING (save_id, feature)
        GROUP BY ALL),
    scored{variant} AS MATERIALIZED (
        SELECT *, product + CASE WHEN model != 'nb' THEN intercept
                                 WHEN least(rows_0, rows_1) > 0 THEN ln(rows_1 / rows_0)
                            END AS score,
               IF(coalesce(round(score, 9) > 0, rows_1 > 0), 4, 0) AS prediction
        FROM products{variant} JOIN scorers{variant} USING (save_id) JOIN {name} USING (id))"""


def assign_clusters_sql(name: str) -> str:
    """Build the ``assigned`` CTE, mapping each row of ``<name>`` to its nearest current centroid."""
    return f"""centres AS MATERIALIZED (
        SELECT feature, coalesce(sum(weight) FILTER (slot = 0), 0) AS c0,
               coalesce(sum(weight) FILTER (slot = 1), 0) AS c1
        FROM model_weights JOIN current_saves USING (save_id) WHERE model = 'kmeans' GROUP BY ALL),
    distances AS (
        SELECT id,
               coalesce(sum(weight * (weight - 2 * coalesce(c0, 0))), 0)
                   + (SELECT coalesce(sum(c0 * c0), 0) FROM centres) AS d0,
               coalesce(sum(weight * (weight - 2 * coalesce(c1, 0))), 0)
                   + (SELECT coalesce(sum(c1 * c1), 0) FROM centres) AS d1
        FROM {name} LEFT JOIN {name}_vectors USING (id) LEFT JOIN centres USING (feature)
        GROUP BY id),
    assigned AS MATERIALIZED (
        SELECT *, (round(d0 - d1, 9) > 0)::INT AS cluster, IF(cluster = 1, d1, d0) AS dist2
        FROM {name} JOIN distances USING (id)
        WHERE EXISTS (FROM current_saves WHERE model = 'kmeans'))"""


def _stem_sql(tokens_table: str) -> str:
    """Build a query that stems each distinct token, temporarily marking consonant ``y`` as ``Y``."""
    vowel, consonant = "[aeiouy]", "[^aeiouy]"
    has_positive_measure = f"regexp_matches(base, '{vowel}{consonant}')"
    measure_gt_one_pattern = f"{vowel}{consonant}.*{vowel}{consonant}"
    is_short_stem = (
        f"regexp_full_match(base, '{vowel}{consonant}|{consonant}+{vowel}[^aeiouywxY]')"
    )
    compound_suffixes = {
        "ate": "ational|ation|ator",
        "tion": "tional",
        "ence": "enci",
        "ance": "anci",
        "ize": "izer|ization",
        "ble": "bli|biliti",
        "al": "alli|alism|aliti",
        "ent": "entli",
        "e": "eli",
        "ous": "ousli|ousness",
        "ive": "iveness|iviti",
        "ful": "fulness|fulli",
    }
    derivational_suffixes = {
        "ic": "icate|iciti|ical",
        "al": "alize",
        "": "ative|ful|ness",
    }

    def build_suffix_step(suffixes: dict[str, str]) -> tuple[str, str]:
        cases = " ".join(
            f"WHEN suffix SIMILAR TO '{old}' THEN '{new}'"
            for new, old in suffixes.items()
        )
        return (
            "|".join(suffixes.values()),
            f"WHEN {has_positive_measure} THEN base || CASE {cases} END",
        )

    steps = [
        (
            "sses|ies|ss|s",
            """WHEN suffix = 's' OR (suffix = 'ies' AND length(w) = 4) THEN w[:-2]
                             WHEN suffix != 'ss' THEN w[:-3]""",
        ),
        (
            "ied|eed|ed|ing",
            f"""WHEN suffix = 'ied' THEN IF(length(w) = 4, w[:-2], w[:-3])
            WHEN suffix = 'eed' THEN IF({has_positive_measure}, w[:-2], w)
            WHEN NOT regexp_matches(base, '{vowel}') THEN w
            WHEN regexp_matches(base, '(at|bl|iz)$') THEN base || 'e'
            WHEN lower(base[-1]) = base[-2] AND base[-1] SIMILAR TO '{consonant}'
                THEN IF(base[-1] SIMILAR TO '[lsz]', base, base[:-2])
            WHEN true THEN IF({is_short_stem}, base || 'e', base)""",
        ),
        ("y", "WHEN length(base) > 1 THEN base || 'i'"),
        build_suffix_step({"al": "alli"}),
        ("logi", f"WHEN regexp_matches(base, '{vowel}') THEN base || 'log'"),
        build_suffix_step(compound_suffixes),
        build_suffix_step(derivational_suffixes),
        (
            "al|[ae]nce|er|ic|[ai]ble|ant|e?ment|ent|ion|ous?|ism|ate|iti|i[vz]e",
            f"""WHEN regexp_matches(base, '{measure_gt_one_pattern}')
                  AND (suffix != 'ion' OR base[-1] IN ('s', 't'))
             THEN base""",
        ),
        ("e", f"WHEN {has_positive_measure} AND NOT {is_short_stem} THEN base"),
        ("ll", f"WHEN regexp_matches(w, '{measure_gt_one_pattern}') THEN w[:-2]"),
    ]
    ctes = [rf"""step_0 AS (SELECT DISTINCT token,
                               regexp_replace(token, '(^|{vowel})y', '\1Y', 'g') AS w
                        FROM {tokens_table})"""]
    for step_index, (suffix_pattern, cases) in enumerate(steps):
        ctes.append(f"""step_{step_index + 1} AS MATERIALIZED (
                SELECT token, CASE WHEN suffix = '' THEN w {cases} ELSE w END AS w
                FROM (SELECT *, regexp_extract(w, '({suffix_pattern})$') AS suffix,
                             left(w, length(w) - length(suffix)) AS base
                      FROM step_{step_index}))""")
    return build_query(
        *ctes,
        f"""SELECT token, CASE
                WHEN token SIMILAR TO '..?|sky|news|howe|proceed|exceed|succeed' THEN token
                WHEN token = 'skies' THEN 'sky'
                WHEN token SIMILAR TO 'dying|lying|tying' THEN token[1] || 'ie'
                WHEN token SIMILAR TO '(inning|outing|canning)s?' THEN rtrim(token, 's')
                ELSE lower(w) END AS stem
            FROM step_{len(steps)}""",
    )


def _murmur3_sql(terms_query: str) -> str:
    """Build a query for the absolute value of each ASCII term's 32-bit MurmurHash3 (seed 0)."""

    def multiply_uint32(value: str, factor: int) -> str:
        return f"(({value})::UBIGINT * {factor}::UBIGINT % {2**32})::BIGINT"

    def rotate_left(value: str, bits: int) -> str:
        return f"({multiply_uint32(value, 2**bits)} + ({value} >> {32 - bits}))"

    block = (
        "list_sum([ascii(term[start + i]) * (1::BIGINT << 8 * i) FOR i IN range(4)])"
    )
    mixed_block = multiply_uint32(
        rotate_left(multiply_uint32("k", 0xCC9E2D51), 15), 0x1B873593
    )
    return f"""
        SELECT term, least(h4, {2**32} - h4) AS hash FROM (
            SELECT term, {multiply_uint32("xor(h1, h1 >> 16)", 0x85EBCA6B)} AS h2,
                   {multiply_uint32("xor(h2, h2 >> 13)", 0xC2B2AE35)} AS h3, xor(h3, h3 >> 16) AS h4
            FROM (
                SELECT term, xor(xor(
                    list_reduce(chunks[:length(term) // 4],
                                lambda h, k: ({rotate_left("xor(h, k)", 13)} * 5 + {0xE6546B64})
                                             % {2**32},
                                0::BIGINT),
                    coalesce(chunks[length(term) // 4 + 1], 0)), length(term)) AS h1
                FROM (SELECT term,
                             [{mixed_block} FOR k IN [{block} FOR start IN range(1, length(term) + 1, 4)]]
                                   AS chunks
                      FROM ({terms_query}))))"""
