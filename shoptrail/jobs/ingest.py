"""Ingest raw log files into the typed action table and quarantine malformed lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, when
from pyspark.sql.types import StructType

from shoptrail.jobs.progress import Progress, log_progress
from shoptrail.plans.joins import lookup_join
from shoptrail.sources.folders import is_complete, list_names, scratch_folder
from shoptrail.sources.logs import ParsedLog, in_line_order, scan_lines, stream_lines
from shoptrail.sources.schema import LOADED_SCHEMA, QUARANTINE_SCHEMA
from shoptrail.sources.sinks import read_table, write_table

ACTIONS = "actions"
QUARANTINE = "quarantine"
FILES = "files"


@dataclass(frozen=True)
class IngestedLog:
    """The output tables of an ingestion run."""

    loaded: DataFrame
    quarantined: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, output_folder: str) -> "IngestedLog":
        """Read the output of a previous :func:`ingest_log` run."""
        return cls(
            read_table(spark, f"{output_folder}/{ACTIONS}", LOADED_SCHEMA),
            read_table(spark, f"{output_folder}/{QUARANTINE}", QUARANTINE_SCHEMA),
        )

    @property
    def actions(self) -> DataFrame:
        """The loaded lines as an action table."""
        return in_line_order(self.loaded)


def ingest_log(
    spark: SparkSession, log_folder: str, output_folder: str, strict: bool = False
) -> IngestedLog:
    """Write valid lines to ``actions`` and malformed lines to ``quarantine``, overwriting both tables."""
    with scratch_folder(spark, "ingest") as scratch:
        log = ParsedLog.of(scan_lines(spark, log_folder), scratch, strict=strict)
        quarantined_df = write_table(log.quarantined, f"{output_folder}/{QUARANTINE}")
        return IngestedLog(
            write_table(log.loaded, f"{output_folder}/{ACTIONS}"), quarantined_df
        )


def ingest_clean_files(
    spark: SparkSession, log_folder: str, output_folder: str
) -> DataFrame:
    """Load only fully valid files into ``actions``, then write and return the load status of every file.

    All lines are validated before any are written, so rows from a rejected file are never visible.
    """
    with scratch_folder(spark, "ingest") as scratch:
        log = ParsedLog.of(scan_lines(spark, log_folder), scratch)
        rejected_files_df = log.quarantined.select("file_name").distinct()
        stored_df = write_table(
            lookup_join(log.loaded, rejected_files_df, ["file_name"], "left_anti"),
            f"{output_folder}/{ACTIONS}",
        )

        is_malformed = col("fault").isNotNull()
        file_status_df = log.numbered.groupBy("file_name").agg(
            when(bool_or(is_malformed), "refused").otherwise("loaded").alias("status"),
            count("*").alias("line_count"),
            count_if(is_malformed).alias("malformed_lines"),
            F.min(when(is_malformed, col("line_no"))).alias("first_malformed_line"),
        )
        loaded_counts_df = stored_df.groupBy("file_name").agg(
            count("*").alias("rows_loaded")
        )
        file_status_df = file_status_df.join(
            loaded_counts_df, "file_name", "left"
        ).fillna({"rows_loaded": 0})
        return write_table(file_status_df, f"{output_folder}/{FILES}")


@dataclass(frozen=True)
class IncrementalLogLoader:
    """Incrementally loads a log folder into an action table, ingesting each file exactly once.

    Spark's file stream source checkpoints each load's file list before any rows are written, so an
    interrupted load is replayed with the same files into the same ``load_no`` partitions. The ``files``
    manifest is written last, and readers see only the loads whose manifest is complete.
    """

    spark: SparkSession
    folder: str

    def load_new_files(
        self,
        log_folder: str,
        max_files: int | None = None,
        progress: Progress = log_progress,
    ) -> None:
        """Load all unprocessed files, in batches of at most ``max_files``."""
        writer = stream_lines(self.spark, log_folder, max_files).writeStream
        writer = writer.foreachBatch(
            lambda batch_df, batch_id: self._store(batch_df, batch_id + 1, progress)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress").trigger(
            availableNow=True
        )
        writer.start().awaitTermination()

    def read(self) -> IngestedLog:
        """Read the rows from all completed loads, including their ``load_no``."""
        return IngestedLog(
            self._read(ACTIONS, LOADED_SCHEMA),
            self._read(QUARANTINE, QUARANTINE_SCHEMA),
        )

    def file_summary(self) -> DataFrame:
        """Return the load number, loaded and quarantined row counts, and session count for each file."""
        log = self.read()
        loaded_counts_df = log.loaded.groupBy("file_name").agg(
            count("*").alias("rows_loaded"),
            count_distinct("session_id").alias("sessions"),
        )
        quarantined_counts_df = log.quarantined.groupBy("file_name").agg(
            count("*").alias("rows_quarantined")
        )
        files_df = self._read(FILES, StructType().add("file_name", "string"))
        summary_df = (
            files_df.join(loaded_counts_df, "file_name", "left")
            .join(quarantined_counts_df, "file_name", "left")
            .fillna(0)
        )
        return summary_df.select(
            "file_name", "load_no", "rows_loaded", "rows_quarantined", "sessions"
        )

    def _store(self, lines_df: DataFrame, load_no: int, progress: Progress) -> None:
        if load_no <= self._last_load():
            return
        with scratch_folder(self.spark, "ingest") as scratch:
            log = ParsedLog.of(lines_df, scratch)
            files_df = log.numbered.select("file_name").distinct()
            for table, df in (
                (ACTIONS, log.loaded),
                (QUARANTINE, log.quarantined),
                (FILES, files_df),
            ):
                write_table(df, f"{self.folder}/{table}/load_no={load_no}")
                progress(table)

    def _last_load(self) -> int:
        """Return the latest completed load number, or 0 if there is none."""
        folder = f"{self.folder}/{FILES}"
        partitions = [
            name
            for name in list_names(self.spark, folder)
            if name.startswith("load_no=")
        ]
        load_numbers = sorted(
            (int(name.removeprefix("load_no=")) for name in partitions), reverse=True
        )
        return next(
            (
                load_no
                for load_no in load_numbers
                if is_complete(self.spark, f"{folder}/load_no={load_no}")
            ),
            0,
        )

    def _read(self, table: str, data_schema: StructType) -> DataFrame:
        schema = StructType([*data_schema]).add("load_no", "integer")
        last_load = self._last_load()
        if last_load == 0:
            return self.spark.createDataFrame([], schema)
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder}/{table}")
            .filter(col("load_no") <= last_load)
        )
