"""DataFrame helpers that let corpus operators handle arbitrary input columns safely."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.sources.storage import SharedPath, materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    return F.coalesce(quoted_col(name).cast("string"), F.lit(""))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a join key from the id and text hash to disambiguate null and duplicate ids."""
    return F.concat_ws(
        ":", quoted_col(id_col).cast("string"), F.xxhash64(text_or_empty(text_col))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Iterable[str]
) -> DataFrame:
    """Add fields of ``struct`` as top-level columns, replacing columns with the same names."""
    temp_col = unique_column_name(df, "result")
    columns = {field: F.col(temp_col)[field] for field in fields}
    return df.withColumn(temp_col, struct).withColumns(columns).drop(temp_col)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_and_clean_shuffle(
    df: DataFrame, checkpoint_dir: SharedPath | None = None
) -> DataFrame:
    """Materialize ``df`` and immediately delete its shuffle files, which are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, checkpoint_dir)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
