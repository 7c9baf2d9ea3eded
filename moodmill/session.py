"""SparkSession setup and package distribution to executors."""

from __future__ import annotations

import threading
import uuid
import zipfile
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the call site of every column operation slows down plans built once per batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project defaults. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("moodmill")
    if master:
        builder = builder.master(master)
    return builder.config(map=DEFAULT_SETTINGS | (settings or {})).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package once per application so that Python workers can import it."""
    package_dir = Path(__file__).parent
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        # If the package is not a directory, it was imported from an archive passed to spark-submit.
        if app_id in _shipped_app_ids or not package_dir.is_dir():
            return
        # Spark manages this directory and serves added files to all current and future executors.
        zip_path = (
            Path(SparkFiles.getRootDirectory())
            / "built"
            / f"moodmill-{uuid.uuid4().hex}.zip"
        )
        zip_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        spark.sparkContext.addPyFile(str(zip_path))
        _shipped_app_ids.add(app_id)
