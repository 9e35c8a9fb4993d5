"""Manage directories and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardrisk.sources.workspace import new_scratch_path

_COMMIT_MARKER = "_COMMITTED"
_HIDDEN_PREFIXES = ("_", ".")


@dataclass(frozen=True)
class Folder:
    """A directory in shared storage. ``folder / "name"`` returns a subdirectory."""

    spark: SparkSession
    path: str

    @classmethod
    def new(cls, spark: SparkSession, prefix: str) -> Folder:
        """An unused folder under the session's ``spark.checkpoint.dir``."""
        return cls(spark, new_scratch_path(spark, prefix))

    def __truediv__(self, name: object) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI. The catalog resolves relative paths against its warehouse."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def create(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        fs, path = self._resolve()
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def has_data(self) -> bool:
        """Return whether any entry is visible to Spark. Listing stops at the first match."""
        fs, path = self._resolve()
        entries = fs.listStatusIterator(path)
        while entries.hasNext():
            if not entries.next().getPath().getName().startswith(_HIDDEN_PREFIXES):
                return True
        return False

    def mark(self, name: str) -> None:
        """Create a marker file. It is empty, so readers can never see a partial write."""
        fs, path = (self / name)._resolve()
        fs.create(path, True).close()

    def commit(self) -> None:
        """Write the commit marker. Restartable jobs recompute any directory without one."""
        self.mark(_COMMIT_MARKER)

    def is_committed(self) -> bool:
        return (self / _COMMIT_MARKER).exists()

    def write_json(self, name: str, content: Any) -> None:
        fs, path = (self / name)._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        fs, path = (self / name)._resolve()
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def replace_rows(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the directory with ``df`` and return a DataFrame that reads the new files.

        The data is written to a staging directory and swapped in once complete, so a failed write
        leaves the old data in place. After a swap, the old data stays in the sibling ``_replaced``
        directory until a retention policy removes it.

        Raises ``ValueError``, without making changes, if the directory contains non-table files.
        """
        allowed_prefixes = (
            "part-",
            *_HIDDEN_PREFIXES,
            *(f"{name}=" for name in partition_by),
        )
        for name in self.names():
            if not name.startswith(allowed_prefixes):
                raise ValueError(f"Not replacing {self.path}: it holds {name}.")
        self.replace(
            lambda path: df.write.save(path, file_format, "append", list(partition_by))
        )
        return self.read_rows(
            df.schema if file_format == "parquet" else None, file_format
        )

    def replace(self, write_fn: Callable[[str], None]) -> None:
        """Replace the contents with the output of ``write_fn(path)``, without deleting any data."""
        target = self._aside("_incoming") if self.exists() else self
        write_fn(target.path)
        if target is not self:
            self._swap_in(target)

    def read_rows(
        self, schema: StructType | None = None, file_format: str = "parquet"
    ) -> DataFrame:
        return self.spark.read.load(self.path, format=file_format, schema=schema)

    def _aside(self, sibling_dir: str) -> Folder:
        """Return a unique path under the given sibling directory."""
        parent, _, name = self.uri.rpartition("/")
        return Folder(self.spark, parent) / sibling_dir / f"{name}-{uuid.uuid4().hex}"

    def _swap_in(self, staging: Folder) -> None:
        backup = self._aside("_replaced")
        self._move_to(backup)
        try:
            staging._move_to(self)
        except Exception:
            backup._move_to(self)
            raise
        self.spark.catalog.refreshByPath(self.path)

    def _move_to(self, destination: Folder) -> None:
        (fs, source), (_, target) = self._resolve(), destination._resolve()
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            raise OSError(f"Could not move {self.path} to {destination.path}.")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
