"""Two-dimensional projection of tweet vectors using an uncentred truncated SVD.

The axes are the two leading eigenvectors of ``X'X``. That matrix is never materialized: a restarted
block Lanczos iteration needs only its products with a few vectors, which are sums over tweets.
The sign of each axis is chosen so that its largest loading is positive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from moodmill.functions.arrow import score_vectors, releasing_broadcasts
from moodmill.functions.sparse import FeatureMatrix, SparseRows
from moodmill.operators.features import with_vectors
from moodmill.operators.staging import Block, StagedVectors, Sums, staged_batches
from moodmill.session import ship_package
from moodmill.sources.storage import ManagedFolder, SharedPath, scratch_folder

# Maximum batch size fitted in a single task: about 100,000 typical tweets.
MAX_LOCAL_BATCH_BYTES = 16 << 20
_BYTES_PER_ROW = 64
_CONCURRENT_FITS = 3

_NUM_AXES = 2
_SEARCH_BLOCK_SIZE = 5
_RETAINED_BASIS_SIZE = 15
_RESIDUAL_TOLERANCE = 0.01
_RANK_TOLERANCE = 1e-10
_MOST_PASSES = 5000


def fit_axes(vectors: StagedVectors) -> FeatureMatrix:
    """Fit the two axes on any number of tweets. Axes beyond the rank of the data are zero."""
    return _compute_leading_axes(
        lambda directions, width: vectors.sum_blocks(
            _block_product, directions, width
        ).by_feature
    )


def project(tweets: DataFrame, axes: FeatureMatrix) -> DataFrame:
    """Add each tweet's coordinates ``pc1`` and ``pc2`` on the given axes."""
    return (
        with_vectors(tweets)
        .withColumn("point", score_vectors(SparseRows.dot, axes))
        .selectExpr("* EXCEPT (point)", "point[0] AS pc1", "point[1] AS pc2")
    )


def project_each_batch(
    tweets: DataFrame,
    *keep: str,
    scratch: SharedPath | None = None,
    largest_local: int = MAX_LOCAL_BATCH_BYTES,
) -> DataFrame:
    """Return ``batch_id``, the ``keep`` columns, and ``pc1`` and ``pc2`` on axes fitted per batch.

    Batch sizes are estimated first. Small batches are fitted in parallel, each in a single task.
    Large batches use a distributed fit, so no task holds more than ``largest_local`` bytes. Their
    points are written to ``scratch``, which defaults to a folder kept until the application ends.
    """
    ship_package(tweets.sparkSession)
    size_sql = (
        "octet_length(tweet)"
        if "tweet" in tweets.columns
        else "8 * size(vector.features)"
    )
    sizes = tweets.groupBy("batch_id").agg(
        F.expr(f"sum({size_sql} + {_BYTES_PER_ROW}) AS bytes")
    )
    large_ids = [
        row.batch_id for row in sizes.filter(f"bytes > {largest_local}").collect()
    ]
    is_large = F.col("batch_id").isin(large_ids)
    schema = StructType(list(tweets.selectExpr("batch_id", *keep).schema))
    schema.add("pc1", DoubleType()).add("pc2", DoubleType())
    points = (
        with_vectors(tweets.filter(~is_large))
        .selectExpr("batch_id", *keep, "vector")
        .groupBy("batch_id")
        .applyInArrow(_project_locally, schema)
    )
    if large_ids:
        points = points.unionByName(
            _project_distributed(tweets.filter(is_large), keep, scratch)
        )
    return points


def _project_distributed(
    tweets: DataFrame, keep: Sequence[str], scratch: SharedPath | None
) -> DataFrame:
    """Fit a few batches concurrently, writing each result so its broadcast axes can be released."""
    spark = tweets.sparkSession
    if scratch is None:
        with scratch_folder(spark, lasting=True) as scratch:
            return _project_distributed(tweets, keep, scratch)
    folder = ManagedFolder(scratch, "points")

    def write_points(batch_id: int, batch: StagedVectors) -> None:
        with releasing_broadcasts():
            points = project(batch.rows(), fit_axes(batch)).drop("vector")
            points.write.parquet(str(folder / str(batch_id)))

    with staged_batches(tweets, *keep) as batches, ThreadPoolExecutor(
        _CONCURRENT_FITS
    ) as pool:
        wrap_target = inheritable_thread_target(spark)
        for future in [
            pool.submit(wrap_target(write_points), *batch) for batch in batches
        ]:
            future.result()
    return spark.read.parquet(str(folder), recursiveFileLookup=True)


def _project_locally(batch: pa.Table) -> pa.Table:
    rows = SparseRows.from_arrow(batch["vector"].combine_chunks())
    pc1, pc2 = rows.dot(
        _compute_leading_axes(lambda directions, _: _product(rows, directions))
    ).T
    points = batch.drop_columns("vector")
    return points.append_column("pc1", pa.array(pc1)).append_column(
        "pc2", pa.array(pc2)
    )


def _product(rows: SparseRows, directions: FeatureMatrix | None) -> FeatureMatrix:
    """Multiply ``X'X`` by ``directions``.

    If ``directions`` is None, use deterministic pseudo-random start vectors that every task can
    compute independently.
    """
    if directions is None:
        angles = np.outer(
            rows.features + 1.0, np.arange(1, _SEARCH_BLOCK_SIZE + 1) ** 0.7
        )
        directions = FeatureMatrix(rows.features, np.cos(np.square(angles)))
    return rows.weighted_sums(rows.dot(directions))


def _block_product(block: Block, directions: FeatureMatrix | None) -> Sums:
    return Sums(_product(block.vectors, directions))


def _compute_leading_axes(
    matmul: Callable[[FeatureMatrix | None, int], FeatureMatrix],
) -> FeatureMatrix:
    initial_block = matmul(None, _SEARCH_BLOCK_SIZE)
    features = initial_block.features
    if len(features) == 0:
        return FeatureMatrix.zeros(_NUM_AXES)
    basis = products = np.empty((len(features), 0))
    new_basis = _orthonormalize(
        initial_block.values, np.sqrt(initial_block.squared_norms.max())
    )
    for _ in range(_MOST_PASSES):
        new_products = matmul(
            FeatureMatrix(features, new_basis), new_basis.shape[1]
        ).values
        basis = np.hstack([basis, new_basis])
        products = np.hstack([products, new_products])
        eigvals, eigvecs = np.linalg.eigh(basis.T @ products)
        eigvals = eigvals[::-1][:_RETAINED_BASIS_SIZE]
        eigvecs = eigvecs[:, ::-1][:, :_RETAINED_BASIS_SIZE]
        basis = basis @ eigvecs
        products = products @ eigvecs
        residuals = (products - basis * eigvals)[:, :_SEARCH_BLOCK_SIZE]
        errors = np.linalg.norm(residuals[:, :_NUM_AXES], axis=0)
        new_basis = _orthonormalize(
            residuals - basis @ (basis.T @ residuals), eigvals[0]
        )
        if new_basis.size == 0 or np.all(
            errors <= _RESIDUAL_TOLERANCE * eigvals[:_NUM_AXES]
        ):
            break
    else:
        raise ArithmeticError(f"the axes did not converge in {_MOST_PASSES} passes")
    axes = np.zeros((len(features), _NUM_AXES))
    for index, axis in enumerate(basis.T[:_NUM_AXES]):
        axes[:, index] = axis * np.sign(axis[np.abs(axis).argmax()])
    return FeatureMatrix(features, axes)


def _orthonormalize(columns: np.ndarray, scale: float) -> np.ndarray:
    """Return an orthonormal column basis, dropping directions negligible relative to ``scale``."""
    directions, singular_values, _ = np.linalg.svd(columns, full_matrices=False)
    return directions[:, singular_values > _RANK_TOLERANCE * scale]
