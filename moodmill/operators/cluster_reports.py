"""Reports on the contents of the two clusters and how well they separate tweets and classes."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.domain import CLASSES, NEGATIVE, POSITIVE, SCORE_DECIMALS
from moodmill.functions.arrow import create_local_df, score_vectors
from moodmill.functions.sparse import SparseRows
from moodmill.functions.terms import term_counts
from moodmill.functions.tokens import token_text
from moodmill.operators.ordering import top_per_group
from moodmill.operators.tallies import merge_counts, unpivot_cells
from moodmill.sources.models import SaveMetadata, build_slot_matrix
from moodmill.sources.storage import materialize

CLUSTERS = (0, 1)
CONTINGENCY_CELLS = {
    f"n{label}_in_{cluster}": (label, cluster)
    for label, cluster in product(CLASSES, CLUSTERS)
}

_CLASS_COUNTS = [f"count_if(sentiment = {label}) AS n{label}" for label in CLASSES]


def build_contingency_table(assignments: DataFrame) -> DataFrame:
    """Count tweets by batch, class and cluster, with running totals. Other labels are ignored."""
    counts = assignments.groupBy("batch_id").agg(
        *(
            F.expr(f"count_if(sentiment = {label} AND cluster = {cluster}) AS {cell}")
            for cell, (label, cluster) in CONTINGENCY_CELLS.items()
        )
    )
    return unpivot_cells(counts, CONTINGENCY_CELLS, "cluster")


def compute_class_distribution(assignments: DataFrame, save: SaveMetadata) -> DataFrame:
    """Return each cluster's training, assigned and per-class tweet counts and majority class."""
    training_counts = create_local_df(
        assignments.sparkSession,
        [
            {"cluster": 0, "learned": save.rows_0},
            {"cluster": 1, "learned": save.rows_1},
        ],
        "cluster INT, learned BIGINT",
    ).selectExpr("*", "0L AS assigned", "0L AS n0", "0L AS n4")
    assigned_counts = assignments.groupBy("cluster").agg(
        *map(F.expr, ["0L AS learned", "count(*) AS assigned", *_CLASS_COUNTS])
    )
    return merge_counts(training_counts, assigned_counts, "cluster").selectExpr(
        "*", f"IF(n4 > n0, {POSITIVE}, {NEGATIVE}) AS majority"
    )


def find_exemplars(assignments: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` tweets nearest each centroid, excluding tweets without terms."""
    # Sorting termless tweets last, instead of filtering first, keeps the plan to one Python call.
    flagged_df = assignments.selectExpr(
        "* EXCEPT (vector)", "size(vector.features) = 0 AS termless"
    )
    order_by = f"termless, round(dist2, {SCORE_DECIMALS}), tweet_id"
    return (
        top_per_group(flagged_df, "cluster", order_by, top_n)
        .filter("NOT termless")
        .drop("termless")
    )


def find_distinctive_terms(assignments: DataFrame, top_n: int) -> DataFrame:
    """Return each cluster's ``top_n`` most distinctive terms.

    Terms are ranked by their relative document frequency in the cluster minus that in the other.
    """
    # Append an empty sentinel term to every tweet, so that its row holds the cluster sizes.
    doc_freqs = materialize(
        assignments.withColumn("counts", term_counts(token_text("tweet")))
        .selectExpr("cluster", "explode(array_append(counts.term, '')) AS term")
        .groupBy("term")
        .agg(
            *(
                F.expr(f"count_if(cluster = {cluster}) AS in_{cluster}")
                for cluster in CLUSTERS
            )
        )
    )
    sizes = doc_freqs.filter("term = ''").drop("term").first() or (0, 0)
    diff_sql = " - ".join(
        f"in_{cluster} / {max(size, 1)}" for cluster, size in zip(CLUSTERS, sizes)
    )
    term_scores = (
        doc_freqs.filter("term != ''")
        .selectExpr("term", f"stack(2, 0, in_0, {diff_sql}, 1, in_1, -({diff_sql}))")
        .toDF("term", "cluster", "tweets", "share_gap")
        .filter("tweets > 0")
    )
    return top_per_group(
        term_scores, "cluster", f"round(share_gap, {SCORE_DECIMALS}) DESC, term", top_n
    )


def compute_cluster_metrics(assignments: DataFrame) -> DataFrame:
    """Compute each cluster's size, inertia, mean silhouette and sentiment purity.

    The silhouette uses squared distances. Their sum from a tweet to all members of a cluster is
    ``n * x.x - 2 * x.s + q``, given the cluster's size ``n``, its sum of vectors ``s`` and its sum
    of squared norms ``q``. This gives the exact result without computing pairwise distances.
    """
    squared_norm_sql = "int(size(vector.features) > 0)"
    members = materialize(
        assignments.selectExpr(
            "sentiment", "cluster", "dist2", "vector", f"{squared_norm_sql} AS norm"
        )
    )
    stats = {
        cluster: (size, norm_sum)
        for cluster, size, norm_sum in members.groupBy("cluster")
        .agg(F.count("*"), F.sum("norm"))
        .collect()
    }
    (size_0, norm_sum_0), (size_1, norm_sum_1) = (
        stats.get(cluster, (0, 0)) for cluster in CLUSTERS
    )
    vector_sums = (
        members.selectExpr(
            "cluster AS slot",
            "inline(arrays_zip(vector.features, vector.weights)) AS (feature, weight)",
        )
        .groupBy("slot", "feature")
        .agg(F.expr("sum(weight) AS weight"))
    )
    dot_products = score_vectors(
        SparseRows.dot, build_slot_matrix(vector_sums.toArrow(), len(CLUSTERS))
    )
    return (
        members.withColumn("dots", dot_products)
        .selectExpr(
            "*",
            f"array({size_0}L, {size_1}L) AS sizes",
            f"""array(greatest({size_0}L * norm - 2 * dots[0] + {norm_sum_0}L, 0),
                      greatest({size_1}L * norm - 2 * dots[1] + {norm_sum_1}L, 0)) AS distances""",
        )
        .selectExpr(
            "*",
            "try_divide(distances[cluster], sizes[cluster] - 1) AS own",
            "try_divide(distances[1 - cluster], sizes[1 - cluster]) AS other",
        )
        .selectExpr(
            "*",
            """CASE WHEN other IS NOT NULL
                    THEN coalesce(try_divide(other - own, greatest(own, other)), 0) END AS fit""",
        )
        .groupBy("cluster")
        .agg(
            *map(
                F.expr,
                [
                    "count(*) AS tweets",
                    "sum(dist2) AS inertia",
                    "avg(fit) AS silhouette",
                ],
            ),
            *map(F.expr, _CLASS_COUNTS),
        )
        .selectExpr(
            "* EXCEPT (n0, n4)", "try_divide(greatest(n0, n4), n0 + n4) AS purity"
        )
    )
