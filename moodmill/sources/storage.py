"""File system utilities for the cluster's shared storage."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class SharedPath:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/{name}")

    def exists(self) -> bool:
        fs, path = self._handles
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._handles
        return fs.isFile(path)

    def usage(self) -> tuple[int, int]:
        """Return the total size in bytes and the file count for this path, recursively."""
        fs, path = self._handles
        summary = fs.getContentSummary(path)
        return summary.getLength(), summary.getFileCount()

    def partition_numbers(self, column: str) -> list[int]:
        """Return the sorted integer values of the ``column=n`` partition directories."""
        fs, path = self._handles
        if not fs.exists(path):
            return []
        # Concatenate the paths in the JVM to avoid several Py4J calls per path.
        children = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(children)
        return sorted(map(int, re.findall(rf"/{column}=(\d+)[,}}]", listing)))

    def read_bytes(self) -> bytes:
        fs, path = self._handles
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file, failing if it already exists."""
        fs, path = self._handles
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: SharedPath) -> None:
        """Rename this path to ``target``, failing if the target already exists."""
        fs, path = self._handles
        _, destination = target._handles
        if fs.exists(destination):
            raise FileExistsError(target.location)
        if not fs.rename(path, destination):
            raise OSError(f"could not rename {self} to {target}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _handles(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedFolder(SharedPath):
    """A uniquely named directory owned by this run. Only these paths support deletion."""

    def __init__(self, parent: SharedPath, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def rename(self, target: SharedPath) -> None:
        super().rename(target)
        self.location, self._handles = target.location, target._handles

    def remove(self) -> None:
        fs, path = self._handles
        fs.delete(path, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion on application exit. It must already exist."""
        fs, path = self._handles
        fs.deleteOnExit(path)


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a unique directory path under the session's checkpoint directory."""
    return ManagedFolder(
        SharedPath(spark, _get_checkpoint_root(spark)) / "moodmill", prefix
    )


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new scratch directory path."""
    return str(create_scratch_folder(spark, "output") if out_dir is None else out_dir)


@contextmanager
def scratch_folder(
    spark: SparkSession, *, lasting: bool = False
) -> Iterator[SharedPath]:
    """Yield a shared scratch directory, deleted on context exit (application exit if ``lasting``)."""
    folder = create_scratch_folder(spark, "scratch")
    try:
        yield folder
    finally:
        if lasting:
            folder.remove_on_exit()
        else:
            folder.remove()


def materialize(rows: DataFrame, scratch: SharedPath | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so the result survives executor loss.

    The files are deleted along with ``scratch``, or on application exit if it is not given.
    """
    if scratch is None:
        with scratch_folder(rows.sparkSession, lasting=True) as scratch:
            return materialize(rows, scratch)
    path = str(ManagedFolder(scratch, "table"))
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the files on context exit."""
    with scratch_folder(rows.sparkSession) as scratch:
        yield materialize(rows, scratch)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="moodmill-"))
    return sc.getCheckpointDir()
