"""Append-only folders on any Hadoop-compatible file system, with a new subfolder and commit marker per write."""

from __future__ import annotations

import json
import logging
from contextlib import closing
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

MARKER_FILE = "_FINISHED"
WRITE_PREFIX = "write="


@dataclass(frozen=True)
class CommitMarker:
    """Manifest of a committed write. The latest marker is authoritative, so readers never replay history.

    `folders` lists the active data folders. `revision` is incremented on updates and deletes, but not on
    appends. `notes` holds writer-defined commit metadata.
    """

    folders: list[str] = field(default_factory=list)
    revision: int = 0
    notes: dict[str, int] = field(default_factory=dict)


class AppendOnlyFolder:
    """A folder whose files are never overwritten or deleted. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, relative_path: str) -> str:
        return f"{self.path}/{relative_path}"

    def exists(self) -> bool:
        return self._files.isDirectory(self._hadoop_path(self.path))

    def create(self) -> None:
        self._files.mkdirs(self._hadoop_path(self.path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching `pattern`, fetched from the JVM as a single string."""
        statuses = self._files.globStatus(self._inside(pattern))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        base_path = self._files.makeQualified(self._hadoop_path(self.path)).toString()
        return sorted(f",{joined_paths[1:-1]}".split(f",{base_path}/")[1:])

    def next_write(self) -> str:
        """Return the next unused subfolder name. Readers ignore it until it is committed with `finish`."""
        last_number = max(
            (int(name.removeprefix(WRITE_PREFIX)) for name in self._writes()), default=0
        )
        return f"{WRITE_PREFIX}{last_number + 1:08d}"

    def last_write(self) -> str:
        """Return the name of the latest committed write, or an empty string if there is none."""
        return self._last_finished(self._writes())[0]

    def finish(self, write_dir: str, marker: CommitMarker) -> None:
        temp_path = f"{write_dir}/{MARKER_FILE}.draft"
        with closing(self._files.create(self._inside(temp_path))) as stream:
            stream.write(bytearray(json.dumps(asdict(marker)).encode()))
        self._move(temp_path, f"{write_dir}/{MARKER_FILE}")
        log.info("wrote %s", self.child(write_dir))

    def marker(self) -> CommitMarker:
        """Return the latest commit marker, or an empty one if there is none. Uncommitted writes are ignored."""
        return self._last_finished(self._writes())[1]

    def move_data_files(self, source: str, target: str) -> None:
        for file in self.glob(f"{source}/part-*"):
            self._move(file, f"{target}/{file.rpartition('/')[2]}")

    def obsolete_paths(self) -> list[str]:
        """List superseded and aborted writes. They can be deleted in any order once no running query reads them."""
        write_dirs = self._writes()
        last_committed, marker = self._last_finished(write_dirs)
        active_dirs = {folder.partition("/")[0] for folder in marker.folders}
        return [
            self.child(write_dir)
            for write_dir in write_dirs
            if write_dir < last_committed and write_dir not in active_dirs
        ]

    def _writes(self) -> list[str]:
        return self.glob(f"{WRITE_PREFIX}*")

    def _last_finished(self, write_dirs: list[str]) -> tuple[str, CommitMarker]:
        for write_dir in reversed(write_dirs):
            marker_path = self._inside(f"{write_dir}/{MARKER_FILE}")
            if self._files.exists(marker_path):
                with closing(self._files.open(marker_path)) as stream:
                    return write_dir, CommitMarker(**json.loads(stream.readAllBytes()))
        return "", CommitMarker()

    def _move(self, source: str, target: str) -> None:
        if not self._files.rename(self._inside(source), self._inside(target)):
            raise OSError(f"cannot move {self.child(source)} to {self.child(target)}")

    def _inside(self, relative_path: str):
        return self._hadoop_path(self.child(relative_path))
