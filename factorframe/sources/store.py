"""Named Parquet tables under one root folder, with all-or-nothing changes.

A table is a folder ``<root>/<name>`` of versions, numbered ``v000001`` and so
on; the last one counts. A version holds

* ``_schema.json``: the declared schema, so empty tables keep their types;
* ``_base``: optional list of Parquet paths that form the table's initial,
  read-only contents (an existing table adopted without copying it);
* ``seg-<id>/``: one sub-folder of Parquet files per write or append.

Readers read the segments by name, so a write in progress (``_pending-*``) is
invisible. A write becomes
visible by one directory rename, which is atomic on HDFS and local file
systems: a job killed part-way leaves only hidden leftovers, never half a
segment. Appends carry an id; an append whose segment already exists is
skipped, which makes retried and restarted jobs idempotent. Overwriting a table
adds a version in the same way, so readers find the old table or the new one.

The store uses the Hadoop FileSystem of the path, so the same code runs on a
laptop folder or on cluster storage. It deletes nothing: superseded versions
stay, and archived tables are moved aside.
"""

from __future__ import annotations

import json
import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from factorframe.schemas import same_columns

log = logging.getLogger(__name__)

SCHEMA_FILE = "_schema.json"
BASE_FILE = "_base"
SEGMENT_PREFIX = "seg-"
FIRST_VERSION = "v000001"


class TableNotFoundError(LookupError):
    """Raised when a named table does not exist in the store."""


class SchemaMismatchError(ValueError):
    """Raised when rows do not match a table's declared schema."""


class TableStore:
    """Named tables under ``root`` (any Hadoop-supported URI or local path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._jvm = jvm
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- paths -----------------------------------------------------------
    def _folder(self, name: str) -> str:
        if not name or "/" in name or name.startswith(("_", ".")):
            raise ValueError(f"invalid table name {name!r}")
        return f"{self.root}/{name}"

    def path(self, name: str) -> str:
        """Folder of the table's current version."""
        folder = self._folder(name)
        return f"{folder}/{(self._list(folder) or [FIRST_VERSION])[-1]}"

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _rename(self, src: str, dst: str) -> bool:
        parent = self._Path(dst).getParent()
        if parent is not None and not self._fs.exists(parent):
            self._fs.mkdirs(parent)
        return bool(self._fs.rename(self._Path(src), self._Path(dst)))

    def _write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._Path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _list(self, path: str) -> list[str]:
        if not self._exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(self._Path(path)))

    # -- metadata --------------------------------------------------------
    def exists(self, name: str) -> bool:
        """True when the table was created completely."""
        return self._exists(f"{self.path(name)}/{SCHEMA_FILE}")

    def schema(self, name: str) -> T.StructType:
        self._require(name)
        return T.StructType.fromJson(json.loads(self._read_text(f"{self.path(name)}/{SCHEMA_FILE}")))

    def segments(self, name: str) -> list[str]:
        """Committed segment ids of a table, oldest name first."""
        self._require(name)
        return [s[len(SEGMENT_PREFIX):] for s in self._list(self.path(name)) if s.startswith(SEGMENT_PREFIX)]

    def has_segment(self, name: str, segment: str) -> bool:
        return self._exists(f"{self.path(name)}/{SEGMENT_PREFIX}{segment}")

    def _base_paths(self, name: str) -> list[str]:
        p = f"{self.path(name)}/{BASE_FILE}"
        if not self._exists(p):
            return []
        return [line for line in self._read_text(p).splitlines() if line]

    def _require(self, name: str) -> None:
        if not self.exists(name):
            raise TableNotFoundError(f"table {name!r} does not exist under {self.root}")

    # -- reads -----------------------------------------------------------
    def read_table(self, name: str, schema: T.StructType | None = None,
                   segments: list[str] | None = None, include_base: bool = True) -> DataFrame:
        """Read a table with its declared schema (or ``schema``, which must match).

        ``segments`` restricts the read to those committed segments, e.g. a
        snapshot taken earlier; by default every committed segment is read.
        A missing table raises ``TableNotFoundError``.
        """
        declared = self.schema(name)
        if schema is not None and not same_columns(schema, declared):
            raise SchemaMismatchError(f"table {name!r} is stored as {declared.simpleString()}, "
                                      f"not {schema.simpleString()}")
        use = schema or declared
        own = self.segments(name) if segments is None else segments
        paths = [f"{self.path(name)}/{SEGMENT_PREFIX}{s}" for s in own]
        # Adopted paths may be partitioned by some columns, so each is read as
        # the table it is; its partition columns then come last.
        parts = [self.spark.read.schema(use).parquet(path).select(*use.names)
                 for path in (self._base_paths(name) if include_base else [])]
        if paths:
            parts.append(self.spark.read.schema(use).parquet(*paths))
        if not parts:
            return self.spark.createDataFrame([], use)
        return reduce(DataFrame.union, parts)

    def note(self, name: str) -> list[str] | None:
        """The lines last saved under ``name`` by ``save_note``, or None."""
        folder = f"{self.root}/_notes/{name}"
        saved = self._list(folder)
        return self._read_text(f"{folder}/{saved[-1]}").splitlines() if saved else None

    def save_note(self, name: str, lines: list[str]) -> None:
        """Keep a few lines beside the tables, such as a job's progress; they appear whole or not at all."""
        folder, aside = f"{self.root}/_notes/{name}", f"{self.root}/_pending/{name}-{uuid.uuid4().hex}"
        self._write_text(aside, "\n".join(lines))
        if not self._rename(aside, f"{folder}/{len(self._list(folder)):09d}"):
            raise OSError(f"could not save note {name!r}")

    # -- writes ----------------------------------------------------------
    def _new_table_folder(self, name: str, schema: T.StructType, data: DataFrame | None,
                          base: list[str] | None, cluster_by: tuple[str, ...] = ()) -> str:
        staging = f"{self.root}/_pending/{name}-{uuid.uuid4().hex}"
        if data is not None:
            _clustered(data, cluster_by).write.parquet(f"{staging}/{SEGMENT_PREFIX}{uuid.uuid4().hex}")
        else:
            self._fs.mkdirs(self._Path(staging))
        if base:
            self._write_text(f"{staging}/{BASE_FILE}", "\n".join(base) + "\n")
        # The schema file is the completion mark: it is written last.
        self._write_text(f"{staging}/{SCHEMA_FILE}", schema.json())
        return staging

    def _install(self, name: str, staging: str, overwrite: bool) -> None:
        folder = self._folder(name)
        versions = self._list(folder)
        if versions and not overwrite:
            return
        version = f"v{int(versions[-1][1:]) + 1:06d}" if versions else FIRST_VERSION
        moved = self._rename(staging, f"{folder}/{version}")
        # Onto a version that another writer has just installed, a rename moves the folder into it.
        if not moved or self._exists(f"{folder}/{version}/{staging.rsplit('/', 1)[1]}"):
            raise OSError(f"could not install version {version} of table {name!r}")

    def write_table(self, name: str, data: DataFrame, overwrite: bool = False,
                    cluster_by: tuple[str, ...] = ()) -> bool:
        """Create ``name`` from ``data`` unless it exists; replace it with ``overwrite``.

        Returns True when the table was written. An existing table is left
        untouched unless ``overwrite``. ``data`` must be a DataFrame: its
        schema is the table's declared schema, so an empty DataFrame gives a
        typed empty table. ``cluster_by`` sorts rows within each written file
        (see ``append_rows``).
        """
        if not isinstance(data, DataFrame):
            raise TypeError("write_table needs a DataFrame with a schema")
        if self.exists(name) and not overwrite:
            return False
        staging = self._new_table_folder(name, data.schema, data, None, cluster_by)
        self._install(name, staging, overwrite)
        return True

    def create_empty(self, name: str, schema: T.StructType) -> bool:
        """Create a typed empty table unless one exists."""
        if self.exists(name):
            return False
        self._install(name, self._new_table_folder(name, schema, None, None), False)
        return True

    def adopt(self, name: str, paths: list[str], schema: T.StructType) -> bool:
        """Create ``name`` whose initial contents are existing Parquet ``paths``.

        Nothing is copied: the paths stay read-only and later appends go to
        new segments of this table.
        """
        if self.exists(name):
            return False
        self._install(name, self._new_table_folder(name, schema, None, list(paths)), False)
        return True

    def append_rows(self, name: str, rows: DataFrame, segment: str | None = None,
                    cluster_by: tuple[str, ...] = ()) -> str | None:
        """Append ``rows`` as one all-or-nothing segment; duplicates are kept.

        ``cluster_by`` sorts rows within each written file (no shuffle), so
        Parquet row groups cover narrow ranges of those columns and range
        filters on them skip most of the file.

        Column names, order and types must equal the table's, else
        ``SchemaMismatchError`` is raised and the table is unchanged. With a
        ``segment`` id that is already committed the call does nothing and
        returns None; otherwise it returns the id of the new segment.
        """
        declared = self.schema(name)
        if not same_columns(rows.schema, declared):
            raise SchemaMismatchError(
                f"rows {rows.schema.simpleString()} do not match table {name!r} "
                f"{declared.simpleString()}"
            )
        seg = segment or uuid.uuid4().hex
        target = f"{self.path(name)}/{SEGMENT_PREFIX}{seg}"
        if self._exists(target):
            log.info("segment %s of %s already committed; skipping", seg, name)
            return None
        pending = f"{self.path(name)}/_pending-{seg}-{uuid.uuid4().hex}"
        _clustered(rows, cluster_by).write.parquet(pending)
        if not self._rename(pending, target):
            if self._exists(target):
                log.info("segment %s of %s committed concurrently", seg, name)
                return None
            raise OSError(f"could not commit segment {seg} of {name!r}")
        return seg

    def archive(self, name: str) -> str:
        """Move a table under ``_archive`` with a unique suffix; returns its new path."""
        self._require(name)
        version = self.path(name).rsplit("/", 1)[1]
        dst = f"{self.root}/_archive/{name}-{uuid.uuid4().hex}"
        if not self._rename(self._folder(name), dst):
            raise OSError(f"could not archive table {name!r}")
        return f"{dst}/{version}"


def _clustered(df: DataFrame, cluster_by: tuple[str, ...]) -> DataFrame:
    return df.sortWithinPartitions(*cluster_by) if cluster_by else df
