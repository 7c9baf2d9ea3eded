"""DuckDB reference queries for the naive Bayes ``experiments`` jobs."""

from itertools import product

from moodmill.plans.shared_sql import (
    ACCURACY,
    CONFUSION_COUNTS,
    LABELLED,
    MACRO_METRICS,
    CUSTOM_STOP_WORDS,
    build_query,
    scored,
    tweets,
    vectors,
    tokenize_sql,
)

_WORDS = ", ".join(
    f"{tweets(name, LABELLED)}, {tokenize_sql(name)}" for name in ("train", "test")
)
_BATCH_IDS = "(SELECT list(DISTINCT batch_id) FROM train)"


def _fit_and_score_sql(
    save_ids: str = "[0]",
    train_filter: str = "true",
    eval_table: str = "test",
    alpha: str = "0.1",
    variant: str = "",
    bits: int = 20,
    **term_options: str,
) -> str:
    """Build CTEs that fit one model per ID in ``save_ids`` and score ``eval_table`` with it.

    Each model is trained on the tweets that match ``train_filter``.
    """
    return f"""{vectors("train", variant, bits=bits, **term_options)},
    {vectors("test", variant, bits=bits, **term_options)},
    lessons{variant} AS (FROM (SELECT *, unnest({save_ids}) AS save_id FROM train) WHERE {train_filter}),
    saves{variant} AS (
        SELECT save_id, 'nb' AS model, count(*) FILTER (sentiment = 0) AS rows_0,
               count(*) FILTER (sentiment = 4) AS rows_1, count(*) AS trained, 0 AS intercept
        FROM lessons{variant} GROUP BY save_id),
    totals{variant} AS (
        SELECT save_id, sentiment // 4 AS slot, feature, weight
        FROM lessons{variant} JOIN train{variant}_vectors USING (id)),
    {scored(eval_table, f"saves{variant}", f"totals{variant}", variant, alpha, bits)}"""


def _size_and_accuracy_sql(param_columns: str, variant: str) -> str:
    return f"""SELECT {param_columns},
                      (SELECT count(DISTINCT feature) FROM totals{variant}) AS features_used,
                      {ACCURACY}
               FROM scored{variant} GROUP BY save_id"""


HOLDOUT_REPORT = build_query(
    _WORDS,
    _fit_and_score_sql(),
    f"SELECT trained, count(*) AS tested, {CONFUSION_COUNTS}, {MACRO_METRICS} FROM scored GROUP BY trained",
)

_BY_BATCH = f"SELECT save_id AS batch_id, trained, {ACCURACY} FROM scored GROUP BY save_id, trained"

LEARNING_CURVE = build_query(
    _WORDS, _fit_and_score_sql(_BATCH_IDS, "batch_id <= save_id"), _BY_BATCH
)

PREQUENTIAL_ACCURACY = build_query(
    _WORDS,
    _fit_and_score_sql(_BATCH_IDS, "batch_id < save_id", "train", variant="_all"),
    "scored AS (FROM scored_all WHERE batch_id = save_id)",
    _BY_BATCH,
)

ACCURACY_BY_SMOOTHING = build_query(
    _WORDS,
    _fit_and_score_sql("[0.001, 0.01, 0.1, 0.5, 1]::DOUBLE[]", alpha="save_id"),
    f"results AS (SELECT save_id AS alpha, {ACCURACY} FROM scored GROUP BY save_id)",
    "SELECT *, row_number() OVER (ORDER BY correct DESC, alpha) = 1 AS best FROM results",
)

_HASH_WIDTHS = range(10, 21, 2)
ACCURACY_BY_HASH_WIDTH = build_query(
    _WORDS,
    *(_fit_and_score_sql(variant=f"_{bits}", bits=bits) for bits in _HASH_WIDTHS),
    " UNION ALL ".join(
        _size_and_accuracy_sql(f"{bits} AS bits", f"_{bits}") for bits in _HASH_WIDTHS
    ),
)

_PREPROCESSING_OPTIONS = list(product((False, True), repeat=2))
ACCURACY_BY_PREPROCESSING = build_query(
    _WORDS,
    *(
        _fit_and_score_sql(
            variant=f"_{use_stemming}_{use_custom_stop_words}",
            word="stem" if use_stemming else "token",
            stop_list=CUSTOM_STOP_WORDS if use_custom_stop_words else "'english'",
        )
        for use_stemming, use_custom_stop_words in _PREPROCESSING_OPTIONS
    ),
    " UNION ALL ".join(
        _size_and_accuracy_sql(
            f"{use_stemming} AS stemming, {use_custom_stop_words} AS own_stop_list",
            f"_{use_stemming}_{use_custom_stop_words}",
        )
        for use_stemming, use_custom_stop_words in _PREPROCESSING_OPTIONS
    ),
)
