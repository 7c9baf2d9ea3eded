"""Tests for versioned tables, the model store and scratch folders."""

import sys
from pathlib import Path
from unittest.mock import Mock
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import LongType

from moodmill.functions.arrow import apply_arrow
from moodmill.functions.sparse import FeatureMatrix
from moodmill.operators.staging import staged
from moodmill.session import ship_package
from moodmill.sources.models import Model, ModelStore
from moodmill.sources.storage import (
    CHECKPOINT_SETTING,
    SharedPath,
    create_scratch_folder,
)
from moodmill.sources.versioned import VersionedTable
from tests.support.dataset import make_vectorized_tweets_df


def make_id_table(spark, folder, **options):
    return VersionedTable(SharedPath(spark, folder), "id BIGINT", **options)


def test_publish_is_atomic_and_idempotent(spark, tmp_path):
    table = make_id_table(spark, tmp_path)
    table.publish(0, spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.publish(1, spark.range(4).selectExpr("6 DIV (3 - id) AS id"))
    table.publish(0, spark.range(99))
    assert table.versions() == [0]
    assert table.read_all().count() == spark.read.parquet(str(tmp_path)).count() == 2


def test_retention_preserves_versions_from_previous_runs(spark, tmp_path):
    make_id_table(spark, tmp_path).publish(0, spark.range(1))
    table = make_id_table(spark, tmp_path, keep=2)
    for version in (1, 2, 10):
        table.publish(version, spark.range(version))
    assert table.versions() == [0, 2, 10]
    assert table.read_latest().count() == 10


def test_model_store_round_trips_models_and_progress(spark, tmp_path):
    features = np.array([0, 7, 2**20 - 1], np.int32)
    models = [
        Model(
            "sgd",
            0,
            3,
            4,
            5,
            -0.1,
            weights=FeatureMatrix(features, np.vstack([0.1, 0, -2])),
        ),
        Model(
            "nb",
            0,
            1,
            2**40,
            0,
            weights=FeatureMatrix(features, np.eye(3, 2) + [0, 1e-300]),
        ),
    ]
    ModelStore(spark, tmp_path).save(models, {"position": [1, 2]})
    stored = ModelStore(spark, tmp_path).latest()
    loaded = stored.load("sgd", "nb", "pa")
    assert stored.progress == {"position": [1, 2]} and list(loaded) == ["sgd", "nb"]
    for expected, actual in zip(models, loaded.values()):
        assert actual.header() == expected.header()
        assert actual.weights.features.tolist() == expected.weights.features.tolist()
        assert actual.weights.values.tolist() == expected.weights.values.tolist()


def test_staging_creates_and_cleans_up_scratch_folder(spark):
    root = Path(spark.conf.get(CHECKPOINT_SETTING))
    before = set(root.glob("*/scratch-*"))
    with staged(make_vectorized_tweets_df(spark, [{"vector": {1: 1.0}}])):
        assert len(set(root.glob("*/scratch-*")) - before) == 1
    assert set(root.glob("*/scratch-*")) == before


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        create_scratch_folder(mock_spark, "anything")


def test_package_is_shipped_to_workers_once(spark):
    def count_shipped_archives(_):
        archives = [path for path in sys.path if Path(path).match("moodmill-*.zip")]
        return pa.array(
            [sum("moodmill/domain.py" in ZipFile(a).namelist() for a in archives)]
        )

    ship_package(spark)
    assert spark.range(1).select(
        apply_arrow(count_shipped_archives, LongType(), "id")
    ).first() == (1,)
