"""Running totals and rankings over groups that may be too large for one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS_PER_PARTITION = 4
_MAX_BUCKETS = 20_000


def with_running_total(
    df: DataFrame, key: str, order_by: str, value: str, alias: str
) -> DataFrame:
    """Add column ``alias``: the running sum of ``value`` per ``key``, including the current row.

    ``order_by`` must be a numeric column that is unique within each group. A plain window would
    sort each group in one task, so rows are bucketed by quantile, summed within each bucket, and
    offset by the totals of earlier buckets. ``df`` is read three times and should be cheap to scan.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = min(_BUCKETS_PER_PARTITION * num_partitions, _MAX_BUCKETS)
    quantiles = df.approxQuantile(
        order_by, [i / buckets for i in range(1, buckets)], 0.25 / buckets
    )
    splits = [-float("inf"), *sorted(set(quantiles) or {0.0}), float("inf")]
    bucketed = Bucketizer(
        splits=splits, inputCol=order_by, outputCol="slice"
    ).transform(df)
    bucketed = bucketed.withColumn("slice", F.expr("int(slice)"))
    offsets = (
        bucketed.groupBy(key, "slice")
        .agg(F.expr(f"sum({value}) AS amount"))
        .selectExpr(
            key,
            "slice",
            f"sum(amount) OVER (PARTITION BY {key} ORDER BY slice) - amount AS before_slice",
        )
    )
    window = f"PARTITION BY {key}, slice ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    return bucketed.join(offsets, [key, "slice"]).selectExpr(
        "* EXCEPT (slice, before_slice)",
        f"before_slice + sum({value}) OVER ({window}) AS {alias}",
    )


def with_row_number(df: DataFrame, key: str, order_by: str, alias: str) -> DataFrame:
    """Add column ``alias``: the 1-based row number within each group."""
    return with_running_total(df, key, order_by, "1", alias)


def top_per_group(df: DataFrame, key: str, order_by: str, top_n: int) -> DataFrame:
    """Return each group's first ``top_n`` rows by the SQL ``order_by``, ranked in ``place``.

    Spark pushes limits up to ``windowGroupLimitThreshold`` below the shuffle, so groups can be
    any size.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if top_n > threshold:
        raise ValueError(
            f"raise spark.sql.optimizer.windowGroupLimitThreshold to {top_n} first"
        )
    rank_expr = f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS place"
    return df.selectExpr("*", rank_expr).filter(f"place <= {top_n}")
