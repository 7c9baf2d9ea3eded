"""Live and replayable streams of raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.sources.tables import LINE_SCHEMA, file_stream_reader, stream_parquet

DEFAULT_HOST = "localhost"
DEFAULT_PORT = 6100


def read_socket_lines(
    spark: SparkSession, host: str = DEFAULT_HOST, port: int = DEFAULT_PORT
) -> DataFrame:
    """Stream lines from a TCP server as ``payload`` and ``received_at``.

    Socket sources are not replayable, so pass this to ``LineReceiver`` and have jobs read its log.
    """
    reader = spark.readStream.format("socket").options(
        host=host, port=port, includeTimestamp=True
    )
    return reader.load().selectExpr("value AS payload", "timestamp AS received_at")


def logged_lines(
    spark: SparkSession, path: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream ``line_id``, ``received_at`` and ``payload`` from a Parquet log of lines."""
    return stream_parquet(spark, path, LINE_SCHEMA, files_per_trigger)


def text_file_lines(
    spark: SparkSession, folder: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream lines from a directory of UTF-8 files as ``content``, ``file`` and ``split``.

    Line feed (LF) is the only line separator. Every job that reads lines also accepts this stream.
    """
    reader = file_stream_reader(spark, files_per_trigger).option("lineSep", "\n")
    return reader.text(str(folder)).selectExpr(
        "value AS content",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
    )
