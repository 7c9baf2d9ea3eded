"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns, including any extra ones. Null text is treated as
empty, null ids are valid ids, and empty input produces empty output. See each operator's
docstring for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm import jobs
from moodmill.llm.decontamination import drop_contaminated
from moodmill.llm.frames import checkpoint_and_clean_shuffle, unique_column_name
from moodmill.llm.secret_scan import redact_secrets
from moodmill.llm.simhash import drop_near_duplicates
from moodmill.llm.tables import read_documents
from moodmill.llm.toxicity import drop_toxic
from moodmill.sources.storage import scratch_folder


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data in ``sf_dir``.

    Null and empty texts get the same score. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(
        docs, jobs.train_toxicity_model(spark, sf_dir), jobs.TOXICITY_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group.

    All texts without words form one group, as do identical rows. Null ids sort last.
    """
    return drop_near_duplicates(docs, jobs.NEAR_DUPLICATE_CONFIG)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by the benchmark in ``sf_dir``.

    Null and empty texts are never flagged. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, jobs.load_benchmark(spark, sf_dir))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text changed. No rows are dropped.

    Rows with null text or no secrets are unchanged, including their existing ``n_chars``.
    """
    original_col = unique_column_name(docs, "original")
    redacted_df = redact_secrets(docs.withColumn(original_col, F.col("text")))
    n_chars = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(original_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into training sequences.

    Null or empty text yields only the end token. Input columns other than id and text are dropped.
    """
    return jobs.pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing to Parquet between stages."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_folder(spark) as scratch_dir:
        for _, stage in cleaning_stages:
            docs = checkpoint_and_clean_shuffle(stage(spark, docs, sf_dir), scratch_dir)
        return checkpoint_and_clean_shuffle(final_stage(spark, docs, sf_dir))
