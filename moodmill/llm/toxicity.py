"""Toxicity scoring with character n-grams scaled by naive Bayes log-count ratios.

Following Wang and Manning (2012), each feature is an n-gram's sublinear term frequency times its
log-count ratio between toxic and non-toxic texts, and a linear classifier is fitted on top. Ratios
are computed over all labelled texts in a fixed hash space; n-grams whose ratio is not statistically
significant are dropped. Only the linear fit uses a bounded sample. Scoring broadcasts the weights
and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from moodmill.functions.arrow import to_list_array
from moodmill.llm.frames import checkpoint_and_clean_shuffle, quoted_col, text_or_empty
from moodmill.llm.logistic import DesignMatrix, fit_balanced, sigmoid
from moodmill.llm.texts import byte_slices, apply_per_slice, normalise_texts
from moodmill.session import ship_package
from moodmill.sources.storage import scratch_folder

NGRAM_LENGTHS = (4, 6, 8)
HASH_BITS = 22

_NUM_BUCKETS = 1 << HASH_BITS
_NUM_BUCKET_RANGES = 256
_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 128 << 10
# Critical value of the G-test at p = 0.001.
_G_TEST_THRESHOLD = 10.83


class ToxicityModel(NamedTuple):
    """One weight per hash bucket, premultiplied by its log-count ratio (16 MiB in total)."""

    weights: np.ndarray
    intercept: float


def fit_toxicity(
    labelled_df: DataFrame,
    *,
    penalty: float = 10.0,
    sample_features: int = 2_000_000,
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on texts labelled 1 (toxic) or 0 (non-toxic).

    The linear fit uses a hash-based sample of whole texts with at most ``sample_features`` non-zero
    features in total, half per class. Rows with a null or any other label are ignored, null texts
    are treated as empty, and examples are deduplicated. If either class is missing, the model
    scores every text 0.5.
    """
    spark = labelled_df.sparkSession
    ship_package(spark)
    label = quoted_col(label_col).try_cast("int")
    examples_df = labelled_df.select(
        text_or_empty(text_col).alias("text"), label.alias("label")
    )
    with scratch_folder(spark) as scratch_dir:
        examples_df = checkpoint_and_clean_shuffle(
            examples_df.filter("label IN (0, 1)").distinct(), scratch_dir
        )
        buckets, ratios = log_count_ratios(examples_df)
        weights = np.zeros(_NUM_BUCKETS, np.float32)
        if not len(buckets):
            return ToxicityModel(weights, 0.0)
        weights[buckets] = ratios
        broadcast_mask = spark.sparkContext.broadcast(weights != 0)
        features = apply_per_slice(
            lambda texts: _build_feature_lists(texts, broadcast_mask.value),
            DataType.fromDDL("ARRAY<STRUCT<bucket: INT, amount: FLOAT>>"),
            F.col("text"),
            slice_bytes=_SLICE_BYTES,
        ).alias("features")
        features_df = examples_df.select(
            "label", F.xxhash64("text").alias("digest"), features
        )
        sample = _sample_per_class(
            checkpoint_and_clean_shuffle(features_df, scratch_dir), sample_features // 2
        )
        broadcast_mask.destroy()
    labels = sample["label"].to_numpy()
    if len(set(labels)) < 2:
        raise ValueError(
            f"sample_features={sample_features} leaves a class without a text"
        )
    row_indices = np.repeat(
        np.arange(len(labels)), pc.list_value_length(sample["features"]).to_numpy()
    )
    sample_buckets, term_freqs = (
        field.to_numpy() for field in pc.list_flatten(sample["features"]).flatten()
    )
    col_indices = np.searchsorted(buckets, sample_buckets)
    values = ratios[col_indices] * term_freqs
    coefficients = fit_balanced(
        DesignMatrix(row_indices, col_indices, values, len(labels), len(buckets)),
        labels,
        penalty,
    )
    weights[buckets] = ratios * coefficients[:-1]
    return ToxicityModel(weights, float(coefficients[-1]))


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column from 0 to 1, where higher means more likely to be toxic.

    Null and empty texts have no n-grams and are scored by the intercept alone. Long texts are not
    truncated. The score depends only on the text, so identical texts score the same, duplicate rows
    and nulls in other columns pass through, and empty input returns no rows. An existing ``score``
    column is overwritten.
    """
    return docs_df.withColumn("score", _score_column(docs_df, model, text_col))


def drop_toxic(
    docs_df: DataFrame,
    model: ToxicityModel,
    threshold: float,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, unchanged."""
    return docs_df.filter(_score_column(docs_df, model, text_col) < threshold)


def log_count_ratios(examples_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted significant buckets and their ratios for (``text``, ``label``) rows."""
    significant_buckets = (
        examples_df.mapInArrow(
            _count_document_frequencies,
            "first INT, counts BINARY, totals ARRAY<BIGINT>",
        )
        .groupBy("first")
        .applyInArrow(_select_significant_buckets, "bucket BIGINT, ratio DOUBLE")
        .toArrow()
        .sort_by("bucket")
    )
    return (
        significant_buckets["bucket"].to_numpy(),
        significant_buckets["ratio"].to_numpy(),
    )


def count_ngrams(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted (text index, bucket) pairs and counts, filtered by ``bucket_mask`` if given."""
    data, sizes = normalise_texts(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    doc_indices = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)[
        data >> 6 != 0b10
    ]
    hashes = code_points * _MULTIPLIER
    packed_keys = []
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * _MULTIPLIER
        if length in NGRAM_LENGTHS:
            buckets = hashes >> (32 - HASH_BITS)
            is_valid = doc_indices[: len(buckets)] == doc_indices[length - 1 :]
            if bucket_mask is not None:
                is_valid &= bucket_mask.take(buckets)
            starts = np.flatnonzero(is_valid)
            packed_keys.append(
                doc_indices[starts].astype(np.int64) << HASH_BITS | buckets[starts]
            )
    sorted_keys = np.sort(np.concatenate(packed_keys))
    run_starts = np.flatnonzero(np.diff(sorted_keys, prepend=-1))
    unique_keys = sorted_keys[run_starts]
    return (
        unique_keys >> HASH_BITS,
        unique_keys & (_NUM_BUCKETS - 1),
        np.diff(run_starts, append=len(sorted_keys)),
    )


def _extract_features(
    texts: pa.Array, bucket_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``count_ngrams`` with log-scaled counts, normalised by the fourth root of text length.

    Long texts match more n-grams by chance, but full length normalisation would dilute a single
    insult too much.
    """
    doc_indices, buckets, counts = count_ngrams(texts, bucket_mask)
    length_scales = ((pc.utf8_length(texts).to_numpy() + 30) / 1200) ** -0.25
    return doc_indices, buckets, (1 + np.log(counts)) * length_scales[doc_indices]


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count a partition's documents per bucket and class, yielding one row per bucket range."""
    counts = np.zeros((_NUM_BUCKETS, 2), np.int32)
    for batch in batches:
        for row_slice in byte_slices(batch["text"], _SLICE_BYTES):
            doc_indices, buckets, _ = count_ngrams(batch["text"][row_slice])
            flat_indices = (
                2 * buckets + batch["label"][row_slice].to_numpy()[doc_indices]
            )
            np.add.at(counts.ravel(), flat_indices, np.int32(1))
    totals = [int(column.sum()) for column in counts.T]
    for range_index, row_slice in enumerate(
        np.split(counts, _NUM_BUCKET_RANGES) if any(totals) else []
    ):
        first_bucket = pa.array([range_index * len(row_slice)], pa.int32())
        yield pa.record_batch(
            {"first": first_bucket, "counts": [row_slice.tobytes()], "totals": [totals]}
        )


def _select_significant_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Incrementally sum a bucket range's partial counts and keep the buckets that pass a G-test."""
    counts = np.zeros((_NUM_BUCKETS // _NUM_BUCKET_RANGES, 2), np.int64)
    totals = np.zeros(2, np.int64)
    for batch in batches:
        first_bucket = batch["first"][0].as_py()
        for partial_counts, partial_totals in zip(batch["counts"], batch["totals"]):
            counts += np.frombuffer(partial_counts.as_buffer(), np.int32).reshape(-1, 2)
            totals += partial_totals.as_py()
    observed_indices = np.flatnonzero(counts.any(axis=1) & totals.all())
    counts = counts[observed_indices]
    class_proportions = totals / totals.sum()
    expected = counts.sum(axis=1, keepdims=True) * class_proportions
    is_significant = (
        2 * (counts * np.log(counts.clip(min=1) / expected)).sum(axis=1)
        >= _G_TEST_THRESHOLD
    )
    # Smooth in proportion to class size so that an unseen n-gram has a log-count ratio of 0.
    log_rates = np.log((counts[is_significant] + 2 * class_proportions) / totals)
    yield pa.record_batch(
        {
            "bucket": first_bucket + observed_indices[is_significant],
            "ratio": log_rates[:, 1] - log_rates[:, 0],
        }
    )


def _build_feature_lists(texts: pa.Array, bucket_mask: np.ndarray) -> pa.Array:
    doc_indices, buckets, term_freqs = _extract_features(texts, bucket_mask)
    fields = [buckets.astype(np.int32), term_freqs.astype(np.float32)]
    features = pa.StructArray.from_arrays(fields, ["bucket", "amount"])
    return to_list_array(np.bincount(doc_indices, minlength=len(texts)), features)


def _sample_per_class(features_df: DataFrame, max_features_per_class: int) -> pa.Table:
    """Sample each class's lowest-hash rows up to the limit, counting the intercept as a feature."""
    # Bin hashes into fewer than 1,000 geometrically growing tiers, so that some tiers fit within
    # the limit regardless of the row count.
    tiered_df = features_df.selectExpr(
        "*", "floor(15 * log2(shiftrightunsigned(digest, 1) | 1)) AS tier"
    )
    running_total = F.sum("amount").over(Window.partitionBy("label").orderBy("tier"))
    selected_tiers_df = (
        tiered_df.groupBy("label", "tier")
        .agg(F.sum(F.size("features") + 1).alias("amount"))
        .withColumn("so_far", running_total)
        .filter(F.col("so_far") <= max_features_per_class)
    )
    sample = tiered_df.join(
        F.broadcast(selected_tiers_df), ["label", "tier"], "left_semi"
    ).toArrow()
    return sample.sort_by([("digest", "ascending"), ("label", "ascending")])


def _score_column(docs_df: DataFrame, model: ToxicityModel, text_col: str) -> Column:
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(
        (model, model.weights != 0)
    )
    return apply_per_slice(
        lambda texts: _score_texts(texts, *broadcast_model.value),
        DoubleType(),
        text_or_empty(text_col),
        slice_bytes=_SLICE_BYTES,
    )


def _score_texts(
    texts: pa.Array, model: ToxicityModel, bucket_mask: np.ndarray
) -> pa.Array:
    doc_indices, buckets, term_freqs = _extract_features(texts, bucket_mask)
    weighted_sums = np.bincount(
        doc_indices, model.weights[buckets] * term_freqs, len(texts)
    )
    return pa.array(sigmoid(weighted_sums + model.intercept))
