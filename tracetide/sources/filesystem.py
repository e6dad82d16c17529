"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import posixpath
import time
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_VERSION_DIGITS = 6


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``. Handles paths and small metadata files, never records.

    With ``editable``, local files are written without a hidden checksum file, which manual edits would invalidate.
    """

    def __init__(self, spark: SparkSession, location: str, *, editable: bool = False):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(self._conf)
        if editable and self._fs.getUri().getScheme() == "file":
            self._fs = self._hadoop.fs.FileSystem.getLocal(
                self._conf
            ).getRawFileSystem()
        self._claimed = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        return self._fs.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, for use with non-Hadoop clients."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def find(self, folder: str, pattern: str = "*") -> list[str]:
        """Return the sorted paths under ``folder`` that match a glob pattern, relative to the folder."""
        statuses = self._fs.globStatus(self._path(f"{folder}/{pattern}")) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def make_folder(self, path: str) -> None:
        """Create a folder and any missing parents, if it does not already exist."""
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str, *, replace: bool = False) -> None:
        """Rename a file or folder. Raise if the target exists, unless it is a file and ``replace`` is set."""
        source_path = self._path(source)
        target_path = self._path(target)
        if not self._fs.exists(target_path):
            self._fs.mkdirs(target_path.getParent())
            if not self._fs.rename(source_path, target_path):
                raise OSError(f"could not move {source} to {target}")
        elif replace:
            options = self._gateway.new_array(self._hadoop.fs.Options.Rename, 1)
            options[0] = self._hadoop.fs.Options.Rename.OVERWRITE
            context = self._hadoop.fs.FileContext.getFileContext(
                self._fs.getUri(), self._conf
            )
            context.rename(source_path, target_path, options)
        else:
            raise FileExistsError(target)

    def read_text(self, path: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid4().hex}")
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def claim(self, parent: str, prefix: str) -> str:
        """Reserve a unique folder path under ``parent``. Only claimed folders and their children can be discarded."""
        folder = posixpath.join(parent, f"{prefix}-{uuid4().hex}")
        self._claimed.add(folder)
        return folder

    def owns(self, path: str) -> bool:
        """Return whether this instance has claimed ``path`` or its parent folder."""
        return not self._claimed.isdisjoint([path, posixpath.dirname(path)])

    def discard(self, path: str) -> None:
        """Recursively delete a folder that this instance owns."""
        if not self.owns(path):
            raise PermissionError(f"{path} was not made in this run")
        self._fs.delete(self._path(path), True)

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a unique hidden staging path under ``parent`` and delete it on exit."""
        folder = self.claim(parent, "_staging")
        try:
            yield folder
        finally:
            self.discard(folder)

    def versions(self, folder: str) -> list[str]:
        """List the paths of the numbered versions in a folder, oldest first."""
        return [
            f"{folder}/{name}"
            for name in self.find(folder, "v" + "[0-9]" * _VERSION_DIGITS)
        ]

    def latest_version(self, folder: str) -> str:
        """Return the path of the latest version, or the folder itself if it is unversioned."""
        return (self.versions(folder) or [folder])[-1]

    @contextmanager
    def new_version(self, folder: str) -> Iterator[tuple[str, str]]:
        """Yield a staging path and the next version's path. On success, commit the version with a single rename."""
        next_version = (
            max(
                (int(path[-_VERSION_DIGITS:]) for path in self.versions(folder)),
                default=0,
            )
            + 1
        )
        version_path = f"{folder}/v{next_version:0{_VERSION_DIGITS}d}"
        with self.staging(folder) as staging_dir:
            yield staging_dir, version_path
            self.move(staging_dir, version_path)

    @contextmanager
    def replacing(self, folder: str) -> Iterator[str]:
        """Yield a staging path that replaces ``folder`` if the block succeeds.

        An existing folder stays readable until the swap, and is then archived in the sibling ``_earlier`` folder.
        """
        parent, name = posixpath.split(self.settled(folder).rstrip("/"))
        with self.staging(parent) as staging_dir:
            yield f"{staging_dir}/{name}"
            self.move(f"{staging_dir}/{name}", posixpath.join(parent, f"_next-{name}"))
        self.settled(folder)

    def settled(self, folder: str) -> str:
        """Swap in any pending, fully written replacement and return ``folder``. This recovers an interrupted swap."""
        parent, name = posixpath.split(folder.rstrip("/"))
        if self.exists(pending_dir := posixpath.join(parent, f"_next-{name}")):
            if self.exists(folder):
                archive_name = f"{name}-{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid4().hex[:8]}"
                self.move(folder, posixpath.join(parent, "_earlier", archive_name))
            self.move(pending_dir, folder)
        return folder
