"""Predefined corpus jobs. Each applies one operator to full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm.decontamination import Benchmark, detect_contamination
from moodmill.llm.language_id import fit_languages, identify_language
from moodmill.llm.licenses import STANDARD_NOTICES, scan_licenses
from moodmill.llm.neighbours import nearest_neighbours
from moodmill.llm.packing import pack_chunks, tokenize_into_chunks
from moodmill.llm.secret_scan import PATTERNS, scan_secrets
from moodmill.llm.simhash import SimHashConfig, find_near_duplicate_groups
from moodmill.llm.substring_dedup import remove_repeated_spans
from moodmill.llm.tables import read_documents, read_table
from moodmill.llm.token_counts import count_tokens, split_sentences
from moodmill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

NEAR_DUPLICATE_CONFIG = SimHashConfig(shingle_words=4, radius=4)
TOXICITY_THRESHOLD = 0.7

_MAX_BROADCAST_LABELS = 2_000_000


def load_benchmark(spark: SparkSession, data_dir: str) -> Benchmark:
    """Load the benchmark with 13-word windows and a threshold of 5% of a document's words."""
    items = read_table(spark, data_dir, "benchmark")
    return Benchmark(items, window_words=13, contaminated_percent=5)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's matched word count and a summary of the matching benchmark items."""
    report = detect_contamination(
        read_documents(spark, data_dir), load_benchmark(spark, data_dir)
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), NEAR_DUPLICATE_CONFIG
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on labelled documents, holding out a third for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_toxicity_holdout())
    if labels.count() <= _MAX_BROADCAST_LABELS:
        labels = F.broadcast(labels)
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fit_toxicity(texts.join(labels.select("doc_id", "toxic"), "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it was held out from training."""
    scored = score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _in_toxicity_holdout().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(2, folds=4)
    predictions = identify_language(
        documents, fit_languages(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return license labels per document. ``base`` columns cover exact standard notice matches."""
    phrases = [notice.phrase for notice in STANDARD_NOTICES]
    exact_matches = F.filter(
        "notices", lambda hit: (hit.edits == 0) & hit.phrase.isin(phrases)
    )
    spans_sql = "transform(notices, found -> concat_ws(':', found.label, found.start, found.end))"
    return (
        scan_licenses(read_documents(spark, data_dir))
        .withColumn("base", exact_matches)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.word) AS first_word",
            "array_max(base.word) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(sort_array(array_distinct(notices.label)), ',') AS labels",
            "coalesce(array_max(notices.similarity), 0D) AS score",
            f"array_join({spans_sql}, ',') AS spans",
        )
    )


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's byte-level BPE tokens, in total and per sentence (comma-separated).

    A token spanning two sentences is assigned to the one containing most of its characters.
    """
    counts = count_tokens(
        read_documents(spark, data_dir), split_sentences("text"), rule="most"
    )
    return counts.selectExpr(
        "doc_id",
        "n_tokens",
        "n_crossing",
        "bigint(size(part_tokens)) AS n_sentences",
        "array_join(part_tokens::ARRAY<INT>::ARRAY<STRING>, ',') AS sentence_tokens",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word passages; report word counts and a hash of the remaining text."""
    # Skip single spaces, which account for nearly all whitespace.
    whitespace_regex = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    cleaned_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), whitespace_regex, " ")
    )
    return remove_repeated_spans(read_documents(spark, data_dir), window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2(cleaned_text, 256).alias("kept_sha256")
    )


def pack_documents(documents: DataFrame, *, with_ids: bool) -> DataFrame:
    """Pack documents into 2,048-token sequences; return chunk positions and token id checksums.

    Set ``with_ids`` to include the token ids, which ``assemble_sequences`` requires.
    Remainders shorter than a sequence are split into 512-token chunks to keep padding under 1%.
    """
    chunks = tokenize_into_chunks(
        documents, "word_bpe_49k.json", end_id=1, rest_tokens=512, word_by_word=True
    )
    metadata_cols = [
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    token_cols = ["ids"] if with_ids else []
    packed = pack_chunks(chunks.select(*metadata_cols, *token_cols))
    return packed.select(*packed.drop("ids").columns, *token_cols)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents in training sequences, without the token ids."""
    return pack_documents(read_documents(spark, data_dir), with_ids=False)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 20 = 0"), embeddings, k=20)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return secret spans per document. The counts and digest cover only the fixed patterns."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.array_join(spans, ",")

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _in_toxicity_holdout() -> Column:
    return _in_fold(1, folds=3)
