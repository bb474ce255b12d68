"""Atomic, versioned tables on plain Parquet or JSON directories, using staged writes.

Spark cannot overwrite a directory that it is reading, and a failed overwrite loses the old data. So
each write is staged in a new directory, then committed by a numbered manifest of the live ones::

    <root>/data/write_id=<id>/event_date=2026-04-01/part-....parquet
    <root>/versions/00000002.json

Readers use the latest manifest. Uncommitted writes are never visible, unchanged partitions keep
their files, and older versions remain readable. Nothing is deleted; :meth:`Table.unused_folders`
lists the directories that are safe to remove. A table supports one writer at a time.
"""

import dataclasses
import json
import logging
from bisect import bisect_left
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.sources import bundles, catalog, files
from tallyhouse.sources.parquet import COMPACT_PARQUET_OPTIONS

Days = Iterable[date | str]

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_WRITE_OPTIONS = {
    "parquet": COMPACT_PARQUET_OPTIONS,
    "json": {"ignoreNullFields": False},
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Write:
    """The output of one Spark write, or a subset of its partitions.

    ``days`` holds the partition values: dates, bucket IDs if the write is partitioned by
    ``bucket_column``, or ``None`` if it is unpartitioned.
    """

    write_id: str
    columns: dict[str, str]
    days: list[str] | None
    bucket_column: str | None = None

    def only(self, days: Days) -> "Write":
        return dataclasses.replace(
            self, days=sorted(set(self.days) & set(map(str, days)))
        )

    def without(self, days: Days) -> "Write":
        return dataclasses.replace(
            self, days=sorted(set(self.days) - set(map(str, days)))
        )


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``notes`` holds job progress metadata, committed with the data."""

    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    writes: list[Write] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    published_at: str | None = None

    def write_ids_by_day(self) -> dict[str, list[str]]:
        """Map each non-empty partition to the IDs of the writes that contain its rows."""
        write_ids: dict[str, list[str]] = {}
        for write in self.writes:
            for day in write.days:
                write_ids.setdefault(day, []).append(write.write_id)
        return write_ids


@dataclass(frozen=True)
class Table:
    """A versioned table under ``root``, optionally partitioned by the date column ``day_column``.

    If ``view`` is set to ``namespace.name``, the current version is exposed as that SQL view.
    """

    spark: SparkSession
    root: str
    day_column: str | None = None
    file_format: str = "parquet"
    view: str | None = None

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the current one. A table with no commits is at version 0."""
        if number is None:
            number = self._live_number()
        if number == 0:
            return Version()
        manifest = json.loads(files.read_text(self.spark, self._version_file(number)))
        return Version(
            **manifest | {"writes": [Write(**write) for write in manifest["writes"]]}
        )

    def history(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return [self.version(number + 1) for number in range(self.version().number)]

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List the data directories not referenced by the last ``keep_versions`` versions.

        These contain overwritten data and abandoned writes. Call only while no writer is active.
        """
        if keep_versions < 1:
            raise ValueError("the live version must be kept")
        retained = map(
            self.version, range(self.version().number, 0, -1)[:keep_versions]
        )
        used_paths = {
            path for version in retained for path in self._folders(version.writes)
        }
        used_parents = {path.rpartition("/")[0] for path in used_paths}
        return [
            path
            for write_dir in self._subfolders(f"{self.root}/data")
            for path in (
                self._subfolders(write_dir)
                if write_dir in used_parents
                else [write_dir]
            )
            if path not in used_paths
            and set(files.list_names(self.spark, path)) - {"_SUCCESS"}
        ]

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version().number > 0

    def read(self, version: int | None = None, days: Days | None = None) -> DataFrame:
        """Read a version. With ``days``, other partitions are pruned before file listing."""
        snapshot = self.version(version)
        if snapshot.number == 0:
            raise FileNotFoundError(f"nothing has been published at {self.root}")
        days = None if days is None else list(days)
        writes = (
            snapshot.writes if days is None else [w.only(days) for w in snapshot.writes]
        )
        return self._scan(writes, snapshot.columns)

    def changed_days(self, from_version: int, to_version: int) -> list[str]:
        """List the partitions whose files differ between two versions. All others are unchanged."""
        old, new = (
            self.version(n).write_ids_by_day() for n in (from_version, to_version)
        )
        return sorted(
            day for day in old.keys() | new.keys() if old.get(day) != new.get(day)
        )

    def read_staged(self, staged: Write) -> DataFrame:
        """Read a staged write so it can be validated before it is committed."""
        return self._scan([staged], staged.columns)

    def data_files(self) -> DataFrame:
        """Return the date, ``path`` and ``length`` of each current file in a partitioned table."""
        paths = self._folders(self.version().writes)
        if not paths:
            return self._no_rows(
                {self.day_column: "date", "path": "string", "length": "bigint"}
            )
        files_df = self._load(paths, "binaryFile")
        return files_df.select(col(self.day_column).cast("date"), "path", "length")

    def ensure(self, columns: Mapping[str, str]) -> int:
        """Create an empty table if needed, or add missing columns without rewriting data files."""
        current = self.version()
        missing = {
            name: dtype
            for name, dtype in columns.items()
            if name not in current.columns
        }
        if not missing:
            return current.number
        return self._record(
            Version(
                current.number + 1,
                current.columns | missing,
                current.writes,
                current.notes,
            )
        )

    def replace(self, rows: DataFrame | Write, **notes: Any) -> int:
        """Overwrite the table with ``rows`` and, like every commit, return the new version number.

        Existing ``notes`` are discarded because they describe the overwritten data.
        """
        current = self.version()
        staged = self._staged(rows)
        return self._record(
            Version(current.number + 1, staged.columns, [staged], notes)
        )

    def rewrite(self, rows: DataFrame | Write, **notes: Any) -> int:
        """Like :meth:`replace`, but keep existing ``notes``. For rows derived from this table."""
        return self.replace(rows, **self.version().notes | notes)

    def append(self, rows: DataFrame | Write, **notes: Any) -> int:
        """Append rows. Newly added columns read as null in older files."""
        return self.overwrite_days(rows, (), **notes)

    def overwrite_days(self, rows: DataFrame | Write, days: Days, **notes: Any) -> int:
        """Atomically drop the partitions in ``days`` and append ``rows``."""
        current, days = self.version(), list(days)
        staged = self._staged(rows)
        for name, dtype in staged.columns.items():
            if current.columns.get(name, dtype) != dtype:
                raise TypeError(
                    f"{name} is {current.columns[name]} in {self.root}, not {dtype}"
                )
        retained = (
            [write.without(days) for write in current.writes]
            if days
            else current.writes
        )
        columns = current.columns | staged.columns
        return self._record(
            Version(
                current.number + 1, columns, [*retained, staged], current.notes | notes
            )
        )

    def restore(self, version: int) -> int:
        """Roll back to an earlier version by committing it as a new version."""
        current_number = self.version().number
        if not 1 <= version <= current_number:
            raise ValueError(f"{self.root} has no version {version}")
        return self._record(
            dataclasses.replace(self.version(version), number=current_number + 1)
        )

    def balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so small partitions are written as one file and large ones are split."""
        return bundles.rebalance(rows, self.day_column) if self.day_column else rows

    def stage(
        self, rows: DataFrame, arranged: bool = False, bucket_column: str | None = None
    ) -> Write:
        """Write rows without committing them. Pass the result to a write method above to commit.

        Rows are rebalanced with :meth:`balanced` first, unless ``arranged`` is true.
        ``bucket_column`` is used only for directory partitioning and is hidden from readers.
        """
        columns = {name: dtype for name, dtype in rows.dtypes if name != bucket_column}
        write_id = files.reserve_folder(f"{self.root}/data/write_id=")
        write = Write(write_id, columns, None, bucket_column)
        path = self._folder(write)
        partition_column = self._partitioning(write)
        rows = rows if arranged else self.balanced(rows)
        options = _WRITE_OPTIONS[self.file_format]
        rows.write.save(path, self.file_format, partitionBy=partition_column, **options)
        if not partition_column:
            return write
        days = [
            partition_path.rpartition("=")[2]
            for partition_path in self._subfolders(path)
        ]
        return dataclasses.replace(write, days=days)

    def _staged(self, rows: DataFrame | Write) -> Write:
        return rows if isinstance(rows, Write) else self.stage(rows)

    def _record(self, version: Version) -> int:
        version = dataclasses.replace(
            version,
            writes=[write for write in version.writes if write.days != []],
            published_at=datetime.now(timezone.utc).isoformat(timespec="seconds"),
        )
        manifest_json = json.dumps(dataclasses.asdict(version))
        files.create_text(self.spark, self._version_file(version.number), manifest_json)
        if self.view:
            sources = [
                catalog.ParquetSource(
                    self._folder(w), w.columns, self._partitioning(w), w.days
                )
                for w in version.writes
            ]
            catalog.replace_view(self.spark, self.view, version.columns, sources)
        _log.info("published version %d of %s", version.number, self.root)
        return version.number

    def _scan(self, writes: list[Write], columns: dict[str, str]) -> DataFrame:
        paths = self._folders(writes)
        if not paths:
            return self._no_rows(columns)
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
        df = self._load(paths, self.file_format, f"{schema}, write_id string")
        return df.selectExpr(*[f"`{name}`" for name in columns])

    def _load(
        self, paths: list[str], file_format: str, schema: str | None = None
    ) -> DataFrame:
        return self.spark.read.load(
            paths, file_format, schema, basePath=f"{self.root}/data"
        )

    def _no_rows(self, columns: dict[str, str]) -> DataFrame:
        return self.spark.sql(catalog.build_empty_select(columns))

    def _folders(self, writes: list[Write]) -> list[str]:
        unpartitioned_paths = [
            self._folder(write) for write in writes if write.days is None
        ]
        return unpartitioned_paths + [
            f"{self._folder(write)}/{self._partitioning(write)}={day}"
            for write in writes
            for day in write.days or ()
        ]

    def _partitioning(self, write: Write) -> str | None:
        return write.bucket_column or self.day_column

    def _folder(self, write: Write) -> str:
        return f"{self.root}/data/write_id={write.write_id}"

    def _subfolders(self, path: str) -> list[str]:
        return [
            f"{path}/{name}"
            for name in files.list_names(self.spark, path)
            if "=" in name
        ]

    def _live_number(self) -> int:
        """Find the latest version by exponential search. Contiguous numbering avoids a listing."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _version_file(self, number: int) -> str:
        return f"{self.root}/versions/{number:08d}.json"
