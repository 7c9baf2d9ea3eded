"""Helpers for querying a folder of input tables from both Spark and DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from moodmill.functions.arrow import create_local_df
from moodmill.functions.terms import VECTOR_TYPE
from moodmill.plans import shared_sql
from moodmill.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def write_parquet(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows with the schema of the named table."""
    columns = [column.split() for column in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns])
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


class Dataset:
    def __init__(self, folder: Path) -> None:
        self.folder = str(folder)

    @classmethod
    def write(cls, folder: Path, tables: dict[str, list[tuple]]) -> Dataset:
        folder.mkdir(exist_ok=True)
        for name in SCHEMAS:
            write_parquet(folder / f"{name}.parquet", name, tables.get(name, []))
        return cls(folder)

    def sql(self, statement: str) -> list[dict]:
        return self._run(statement).to_pylist()

    def tweets(self, split: str) -> list[dict]:
        """Return the non-null ``train`` or ``test`` tweets, each with a ``vector`` dict."""
        return self._with_vectors(shared_sql.tweets(split), split)

    def records(self, split: str, seconds: int = 5) -> list[dict]:
        """Return the valid ``train`` or ``test`` feed records, each with a ``vector`` dict."""
        return self._with_vectors(shared_sql.records(split, seconds=seconds), split)

    def current_save(self, model: str) -> dict:
        """Return the model's current save, with a dict of weights for each of its ``slots``."""
        statement = f"FROM current_saves WHERE model = '{model}'"
        [save] = self.sql(shared_sql.build_query(shared_sql.CURRENT_SAVES, statement))
        save["slots"] = [{}, {}]
        for row in self.sql(f"FROM model_weights WHERE save_id = {save['save_id']}"):
            save["slots"][row["slot"]][row["feature"]] = row["weight"]
        return save

    def assert_gives(self, df: DataFrame, statement: str) -> None:
        """Assert that the DataFrame matches the SQL result in rows, column names and types."""
        actual = df.toArrow()
        expected = self._run(statement)
        assert (
            df.schema.simpleString()
            == from_arrow_schema(expected.schema).simpleString()
        )
        assert_same_rows(actual.to_pylist(), expected.to_pylist())

    def _run(self, statement: str) -> pa.Table:
        with duckdb.connect() as conn:
            for path in Path(self.folder).glob("*.parquet"):
                conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
            return conn.sql(statement).to_arrow_table()

    def _with_vectors(self, cte: str, name: str) -> list[dict]:
        rows = self.sql(
            shared_sql.build_query(
                shared_sql.vectorize_sql(cte, name),
                f"""FROM {name} LEFT JOIN (SELECT id, map(list(feature), list(weight)) AS vector
                                           FROM {name}_vectors GROUP BY id) USING (id)""",
            )
        )
        return [row | {"vector": dict(row["vector"] or [])} for row in rows]


def make_vectorized_tweets_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a single-batch DataFrame of vectorized tweets from rows with a ``vector`` dict."""
    vectors = [sorted(row["vector"].items()) for row in rows]
    tweets = [
        {"tweet_id": tweet_id, "batch_id": 0}
        | row
        | {
            "vector": {
                "features": [f for f, _ in vector],
                "weights": [w for _, w in vector],
            }
        }
        for tweet_id, (row, vector) in enumerate(zip(rows, vectors))
    ]
    schema = (
        "tweet_id BIGINT, batch_id BIGINT, sentiment INT, vector "
        + VECTOR_TYPE.simpleString()
    )
    return create_local_df(spark, tweets, schema).coalesce(2)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert left.keys() == right.keys()
        assert all(_is_close(left[name], right[name]) for name in left), (left, right)


def _row_sort_key(row: dict) -> tuple:
    exact_fields = [
        (name, row[name]) for name in sorted(row) if isinstance(row[name], int | str)
    ]
    return repr(exact_fields), [
        row[name] for name in sorted(row) if isinstance(row[name], float)
    ]


def _is_close(one, other) -> bool:
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
