"""Skew-resistant joins and aggregations for data in which a hot key holds many of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from moodmill.llm.frames import checkpoint_and_clean_shuffle, get_shuffle_partitions

_MAX_BROADCAST_GROUPS = 1_000_000


def hash_bucket(num_buckets: int | Column, *columns: Column | str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))


def group_round_robin(df: DataFrame, group_id_col: str, num_tasks: int) -> GroupedData:
    """Group by an integer id, partitioning round-robin because hashing few groups causes skew."""
    with_task_df = df.withColumn(
        "task", F.pmod(group_id_col, F.lit(num_tasks)).cast("int")
    )
    return with_task_df.repartitionById(num_tasks, "task").groupBy("task", group_id_col)


def with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Add a ``salt`` column that distributes each key's rows across the shuffle partitions."""
    return df.withColumn("salt", hash_bucket(get_shuffle_partitions(df), spread_by))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Inner join on a salted key, replicating each lookup row only for the salts its key uses."""
    salted_df = with_salt(df, spread_by)
    replicated_df = (
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, "salt"]).drop("salt")


def with_group_minimum(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Add the per-key ``minimum`` of ``value_col``, salting so a hot key is split across tasks."""
    salted_df = with_salt(df, value_col)
    min_df = (
        salted_df.groupBy(key_col)
        .agg(F.min(value_col).alias("minimum"), F.collect_set("salt").alias("salts"))
        .select(key_col, "minimum", F.explode("salts").alias("salt"))
    )
    return salted_df.join(min_df, [key_col, "salt"]).drop("salt")


def split_large_groups(
    df: DataFrame, group_col: str, spread_by: str, max_rows: int
) -> DataFrame:
    """Split each group into subgroups of at most roughly ``max_rows`` rows.

    Adds ``parts`` (the number of subgroups) and ``part`` (the row's subgroup index).
    ``spread_by`` must be unique within a group. ``df`` is scanned twice.
    """
    part_counts_df = df.groupBy(group_col).agg(
        F.ceil(F.count("*") / max_rows).alias("parts")
    )
    large_groups_df = checkpoint_and_clean_shuffle(part_counts_df.filter("parts > 1"))
    num_large = large_groups_df.count()
    if num_large:
        lookup_df = (
            F.broadcast(large_groups_df)
            if num_large <= _MAX_BROADCAST_GROUPS
            else large_groups_df
        )
        df = df.join(lookup_df, group_col, "left").fillna(1, "parts")
    else:
        df = df.withColumn("parts", F.lit(1).cast("long"))
    return df.withColumn("part", hash_bucket(F.col("parts"), spread_by, group_col))
