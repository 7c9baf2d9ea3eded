"""Tabular views for inspecting stored models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.domain import CLASSES, INTERCEPT_FEATURE, KMEANS, NAIVE_BAYES
from moodmill.functions.arrow import create_local_df
from moodmill.sources.models import WEIGHT_SCHEMA, StoredVersion


def with_constant_feature(version: StoredVersion) -> DataFrame:
    """Return classifier weights plus ``INTERCEPT_FEATURE`` rows for intercepts and class counts."""
    intercept_rows = [
        {
            "model": name,
            "slot": slot,
            "feature": INTERCEPT_FEATURE,
            "weight": float(weight),
        }
        for name, metadata in version.saves.items()
        for slot, weight in enumerate(
            (metadata.rows_0, metadata.rows_1)
            if name == NAIVE_BAYES
            else (metadata.intercept,)
        )
    ]
    spark = version.weights.sparkSession
    return version.weights.unionByName(
        create_local_df(spark, intercept_rows, WEIGHT_SCHEMA)
    )


def classifiers_by_feature(
    version: StoredVersion, model_names: Sequence[str]
) -> DataFrame:
    """Pivot to one row per feature and one column per classifier (per class for naive Bayes)."""
    columns = {}
    for name in model_names:
        if name == NAIVE_BAYES:
            columns |= {
                f"{name}_{label}": (name, slot) for slot, label in enumerate(CLASSES)
            }
        else:
            columns[name] = (name, 0)
    selected = replace(
        version, saves={name: version.save_of(name) for name in model_names}
    )
    return _pivot_by_feature(with_constant_feature(selected), columns)


def centres_by_feature(version: StoredVersion) -> DataFrame:
    """Return both centres' coordinates and cluster sizes for each feature nonzero in either."""
    metadata = version.save_of(KMEANS)
    centres = version.weights.filter(f"model = '{KMEANS}'")
    return _pivot_by_feature(
        centres, {"centre_0": (KMEANS, 0), "centre_1": (KMEANS, 1)}
    ).selectExpr("*", f"{metadata.rows_0}L AS rows_0", f"{metadata.rows_1}L AS rows_1")


def _pivot_by_feature(
    weights: DataFrame, columns: dict[str, tuple[str, int]]
) -> DataFrame:
    return weights.groupBy("feature").agg(
        *(
            F.expr(
                f"sum(IF(model = '{model}' AND slot = {slot}, weight, 0)) AS {column}"
            )
            for column, (model, slot) in columns.items()
        )
    )
