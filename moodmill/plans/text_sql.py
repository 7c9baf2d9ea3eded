"""DuckDB SQL reference implementations of the ``text`` jobs."""

from moodmill.plans.shared_sql import (
    CLEANING_RULES,
    LABELLED,
    CUSTOM_STOP_WORDS,
    clean_text_sql,
    build_query,
    tweets,
    vectorize_sql,
)

_VECTORIZED_TRAIN = vectorize_sql(tweets("train"), "train")

CLEANED_TEXTS = build_query(
    tweets("train"),
    f"""SELECT tweet_id, {clean_text_sql("tweet", CLEANING_RULES[:1])} AS raw, {clean_text_sql("tweet")} AS clean
        FROM train""",
)

_BEFORE_AND_AFTER = [
    f"""(SELECT tweet_id, {clean_text_sql("tweet", CLEANING_RULES[:rule_number])} AS old,
                {clean_text_sql("old", [rule])} AS new FROM train)"""
    for rule_number, rule in enumerate(CLEANING_RULES)
]

CHANGED_TEXTS = build_query(
    tweets("train"),
    " UNION ALL ".join(
        f"SELECT tweet_id, {rule_number} AS rule_number, new AS text FROM {subquery} WHERE old != new"
        for rule_number, subquery in enumerate(_BEFORE_AND_AFTER)
    ),
)

RULE_IMPACT = build_query(
    tweets("train"),
    " UNION ALL ".join(
        f"""SELECT {rule_number} AS rule_number, count(*) FILTER (old != new) AS tweets_changed,
                   coalesce(sum(length(old) - length(new)), 0)::BIGINT AS chars_removed
            FROM {subquery}"""
        for rule_number, subquery in enumerate(_BEFORE_AND_AFTER)
    ),
)

TOKEN_LISTS = build_query(
    _VECTORIZED_TRAIN, "SELECT id AS tweet_id, tokens FROM train_tokens"
)

STEM_TABLE = build_query(
    _VECTORIZED_TRAIN,
    "SELECT token, stem, count(*) AS occurrences FROM train_words GROUP BY ALL",
)

STEMMED_TEXTS = build_query(
    _VECTORIZED_TRAIN,
    """SELECT tweet_id, sentiment, coalesce(string_agg(stem, ' ' ORDER BY place), '') AS stemmed
       FROM train LEFT JOIN train_words USING (id) GROUP BY ALL""",
)

TERM_COUNTS = build_query(
    _VECTORIZED_TRAIN, "SELECT id AS tweet_id, term, occurrences FROM train_terms"
)

STEMS_WITHOUT_STOP_WORDS = build_query(
    _VECTORIZED_TRAIN,
    f"""marked AS (SELECT *, stem IN ({CUSTOM_STOP_WORDS}) AS listed
                   FROM train_words WHERE length(stem) > 1)""",
    """SELECT tweet_id,
              coalesce(string_agg(stem, ' ' ORDER BY place) FILTER (NOT listed), '') AS kept,
              count(*) FILTER (listed) AS removed
       FROM train LEFT JOIN marked USING (id) GROUP BY ALL""",
)

HASHED_FEATURES = build_query(
    _VECTORIZED_TRAIN,
    "SELECT id AS tweet_id, feature, occurrences, weight FROM train_vectors",
)

COLLIDING_TERMS = build_query(
    _VECTORIZED_TRAIN,
    """SELECT term, feature, sum(occurrences)::BIGINT AS occurrences,
              count(*) OVER (PARTITION BY feature) AS terms_in_feature
       FROM train_terms GROUP BY term, feature QUALIFY terms_in_feature > 1""",
)

UNSEEN_FEATURES = build_query(
    vectorize_sql(tweets("train", LABELLED), "train"),
    vectorize_sql(tweets("test"), "test"),
    """SELECT batch_id, count(DISTINCT id) AS tweets, count(*) - count(feature) AS termless,
              count(feature) AS pairs,
              count(feature) FILTER (feature NOT IN (SELECT feature FROM train_vectors)) AS unseen,
              unseen / nullif(pairs, 0) AS unseen_rate
       FROM test LEFT JOIN test_vectors USING (id) GROUP BY batch_id""",
)

VECTOR_TABLE = build_query(
    _VECTORIZED_TRAIN,
    """lists AS (SELECT id, list(feature ORDER BY feature) AS features,
                        list(weight ORDER BY feature) AS weights
                 FROM train_vectors GROUP BY id)""",
    """SELECT tweet_id, batch_id, sentiment, coalesce(features, []) AS features,
              coalesce(weights, []) AS weights
       FROM train LEFT JOIN lists USING (id)""",
)

STEM_DICTIONARY = build_query(
    _VECTORIZED_TRAIN,
    """SELECT token, stem, feature, count(*) AS occurrences, min(batch_id) AS first_batch_id,
              max(batch_id) AS last_batch_id
       FROM train_words JOIN train USING (id)
       LEFT JOIN (SELECT DISTINCT term AS stem, feature FROM train_terms) USING (stem)
       GROUP BY ALL""",
)
