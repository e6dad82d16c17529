"""Fault injection helpers that simulate a process crash just before or after a table commit."""

from contextlib import AbstractContextManager
from unittest import mock

from tracetide.sources.filesystem import FileSystem
from tracetide.sources.stored_table import VersionedTable


class Stopped(Exception):
    """Raised to simulate a job crash."""


def fail_before_commit(table: VersionedTable) -> AbstractContextManager:
    """Return a context manager in which writes to the table fail after writing data but before committing."""
    return _inject_commit_failure(table, after_commit=False)


def fail_after_commit(table: VersionedTable) -> AbstractContextManager:
    """Return a context manager in which writes to the table commit, then fail before returning to the caller."""
    return _inject_commit_failure(table, after_commit=True)


def _inject_commit_failure(
    table: VersionedTable, after_commit: bool
) -> AbstractContextManager:
    original_publish_text = FileSystem.publish_text

    def publish_with_failure(fs: FileSystem, path: str, text: str) -> None:
        is_target_table = path.startswith(f"{table.path}/")
        if after_commit or not is_target_table:
            original_publish_text(fs, path, text)
        if is_target_table:
            raise Stopped

    return mock.patch.object(FileSystem, "publish_text", publish_with_failure)
