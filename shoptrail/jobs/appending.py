"""Append raw log files to the action store for use by merges and downstream table jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shoptrail.jobs.deliveries import ActionStore
from shoptrail.plans.joins import lookup_join
from shoptrail.plans.lineage import checkpoint
from shoptrail.plans.sequences import Sequences
from shoptrail.sources.folders import scratch_folder
from shoptrail.sources.logs import ParsedLog, file_names, list_files, scan_lines
from shoptrail.sources.schema import QUARANTINE_SCHEMA
from shoptrail.sources.versioned import VersionedTable

_LINE_ORDER = ["file_name", "line_no"]


class LogAppender:
    """Appends each log file to a store exactly once and writes malformed lines to a quarantine table."""

    def __init__(self, store: ActionStore, quarantine_folder: str):
        self._store = store
        self._quarantine = VersionedTable(
            store.spark, quarantine_folder, QUARANTINE_SCHEMA.toDDL()
        )

    def quarantined(self) -> DataFrame:
        """Return the malformed lines from all files processed so far."""
        return self._quarantine.read()

    def append(self, log_folder: str, reserved: int | None = None) -> None:
        """Atomically append valid lines from new files, assigning ``seq`` in file name and line order.

        Numbering continues after the highest ``seq`` that is stored or ``reserved`` for pending deliveries,
        and starts at 1 if there is neither. Files are identified by name, so reruns are idempotent.
        """
        stored_df = self._store.read_with_origin()
        if (lines_df := _read_new_lines(log_folder, stored_df)) is None:
            return
        with scratch_folder(self._store.spark, "append") as scratch:
            log = ParsedLog.of(lines_df, scratch)
            quarantined_files_df = self.quarantined().select("file_name").distinct()
            if not (
                malformed_df := lookup_join(
                    log.quarantined, quarantined_files_df, ["file_name"], "left_anti"
                )
            ).isEmpty():
                self._quarantine.upsert(
                    (self._quarantine.latest_version() or 0) + 1, malformed_df
                )
            if not log.loaded.isEmpty():
                numbered_df = (
                    Sequences.of(log.loaded, [], _LINE_ORDER).with_position("seq").rows
                )
                self._store.append(
                    numbered_df.withColumn(
                        "seq", col("seq") + _get_max_used_seq(stored_df, reserved)
                    )
                )


def _read_new_lines(log_folder: str, stored_df: DataFrame) -> DataFrame | None:
    """Read lines from files that have no stored actions, or return None if there are no such files."""
    spark = stored_df.sparkSession
    is_known = col("is_known")
    # The scan snapshots its file list first, so the listing below covers it even while new files arrive.
    lines_df = scan_lines(spark, log_folder)
    known_files_df = (
        stored_df.select("file_name").distinct().withColumn("is_known", lit(True))
    )
    files_df = checkpoint(
        file_names(list_files(spark, log_folder)).join(
            known_files_df, "file_name", "left"
        )
    )
    min_path, max_path = (
        files_df.filter(is_known.isNull()).agg(F.min("path"), F.max("path")).first()
    )
    if min_path is None:
        return None
    # Spark prunes files outside this path range; the anti join drops already loaded files within it.
    lines_df = lines_df.filter(col("path").between(min_path, max_path))
    return lookup_join(
        lines_df, files_df.filter(is_known).select("path"), ["path"], "left_anti"
    )


def _get_max_used_seq(stored_df: DataFrame, reserved: int | None) -> int:
    """Return the highest stored or reserved ``seq``, or 0 if none. The scan skips row groups up to ``reserved``."""
    candidates_df = (
        stored_df if reserved is None else stored_df.filter(col("seq") > reserved)
    )
    return candidates_df.agg(coalesce(F.max("seq"), lit(reserved), lit(0))).first()[0]
