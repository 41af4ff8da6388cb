"""Helpers for Hadoop-compatible file systems and shared storage for intermediate data."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SUCCESS_MARKER = "_SUCCESS"
_TABLE_ENTRY = re.compile(
    r"\.?part-|\._SUCCESS|_temporary|__magic|\.spark-staging|\w+="
)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data that all executors can access.

    The folder is configured by ``spark.checkpoint.dir``. Only local sessions fall back to a
    temporary folder, because on a cluster it would be lost along with its node.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="shoptrail-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/shoptrail-{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield the path of a new work folder and delete the folder on exit."""
    folder = new_work_folder(spark, label)
    try:
        yield folder
    finally:
        file_system, path = hadoop_path(spark, folder)
        file_system.delete(path, True)


def file_stream_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    """Return a stream reader with recursive file lookup and at most ``max_files`` files per micro-batch.

    ``maxFileAge`` is raised because by default Spark skips files over a week older than the newest
    file, such as those restored from a backup.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    )


def table_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer (Parquet by default) that overwrites the table in ``folder`` and adds a ``_SUCCESS`` marker.

    Raises ``FileExistsError`` if the folder contains anything other than a table or partial output
    from an unfinished write, so that a mistyped path cannot delete unrelated files.
    """
    spark = df.sparkSession
    if not is_complete(spark, folder) and not all(
        map(_TABLE_ENTRY.match, list_names(spark, folder))
    ):
        raise FileExistsError(f"{folder} holds files that are not part of a table")
    return (
        df.write.format("parquet")
        .mode("overwrite")
        .option("path", folder)
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker that :func:`table_writer` adds on completion."""
    file_system, marker = hadoop_path(spark, f"{folder}/{_SUCCESS_MARKER}")
    return file_system.exists(marker)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Add the ``_SUCCESS`` marker to a folder populated by multiple writes."""
    touch(spark, f"{folder}/{_SUCCESS_MARKER}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    file_system, path = hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def touch(spark: SparkSession, file_path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, path = hadoop_path(spark, file_path)
    file_system.createNewFile(path)


def write_text(spark: SparkSession, file_path: str, text: str) -> None:
    """Write a small text file."""
    file_system, path = hadoop_path(spark, file_path)
    with closing(file_system.create(path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a small text file."""
    file_system, path = hadoop_path(spark, file_path)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return a location's Hadoop ``FileSystem`` and ``Path`` via the JVM, as PySpark has no API for them."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
