"""Spark session setup required to run this package's array code in Python workers."""

import io
import zipfile
from contextlib import closing
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from shoptrail.sources.folders import hadoop_path, new_work_folder

_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 4 * 1024 * 1024
_PACKAGE_DIR = Path(__file__).parents[1]
_prepared_contexts = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap Arrow batches at 4 MiB, unless the session already sets a limit.

    Spark's default is 64 MiB, and several copies of each batch are held off-heap.
    """
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, str(_TRANSFER_BYTES))
    # A package imported from an archive was submitted with ``--py-files``, so the executors already have it.
    if _PACKAGE_DIR.is_dir() and spark.sparkContext not in _prepared_contexts:
        file_system, path = hadoop_path(spark, f"{new_work_folder(spark, 'code')}.zip")
        with closing(file_system.create(path)) as stream:
            stream.write(_build_package_archive())
        spark.sparkContext.addPyFile(file_system.makeQualified(path).toUri().toString())
        _prepared_contexts.add(spark.sparkContext)


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()
