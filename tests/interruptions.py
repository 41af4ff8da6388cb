"""Helpers for testing job interruption and restart."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock
from shoptrail.sources.versioned import VersionedTable


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_while_writing(table_name: str) -> Iterator[None]:
    """Simulate a crash during the next write to the table, leaving its data files without a _SUCCESS marker."""
    original_commit = VersionedTable._commit

    def failing_commit(table, version, layout):
        original_commit(table, version, layout)
        if Path(table.folder).name == table_name:
            Path(table.folder, f"{version:08d}", "_SUCCESS").unlink()
            raise Stopped(table_name)

    with mock.patch.object(VersionedTable, "_commit", failing_commit):
        yield


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time in nanoseconds of every file under a directory."""
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }
