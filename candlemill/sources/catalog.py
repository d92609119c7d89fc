"""Catalog registration and partition management for an external Parquet table.

A change may require several ALTER TABLE statements. It is first recorded in the table properties,
and each statement is idempotent, so an interrupted change is completed when the table is next
opened. Dropping or relocating a partition of an external table does not modify any files.

Without a metastore, Spark's catalog only lasts for the session. In that case the table metadata is
backed up in the table directory, so the next session can register the table again.
"""

import json
import threading
import uuid
from collections.abc import Collection, Iterable, Mapping
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from candlemill.sources.files import Folder

# Partition column names, and the partition value Spark uses for a null date.
DAY = "utc_day"
BUCKET = "sym_bucket"
LOAD = "load_id"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Properties set on every table: a random ID and a version that increments with each change.
IDENTITY = "candlemill.identity"
CHANGES = "candlemill.changes"

_UNFINISHED_PROPERTY = "candlemill.unfinished"
_LOCK = threading.RLock()


class Partition(NamedTuple):
    """Partition column values, with the date in Spark's string format."""

    day: str
    bucket: int
    load: int

    @classmethod
    def named(cls, name: str) -> "Partition":
        """Parse a partition name returned by SHOW PARTITIONS."""
        day, bucket, load_id = (part.partition("=")[2] for part in name.split("/"))
        return cls(day, int(bucket), int(load_id))

    def __str__(self) -> str:
        return f"PARTITION ({DAY} = '{self.day}', {BUCKET} = {self.bucket}, {LOAD} = {self.load})"


class CatalogEntry:
    """An external table named `database.table`, created with `initial` properties if missing."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: Folder,
        schema: StructType,
        initial: Mapping[str, str],
    ) -> None:
        self._spark = spark
        self._name = name
        self._folder = folder
        self._schema, self._initial = schema, initial
        self._in_memory = (
            spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )
        self._backup = _Backup(folder)
        self._opened: dict[str, str] = {}

    @property
    def next_change(self) -> int:
        """The next table version. The table must be open."""
        return int(self._opened[CHANGES]) + 1

    def open(self) -> dict[str, str]:
        """Register the table if needed, complete any pending change and return its properties."""
        with _LOCK:
            properties = (
                self._properties()
                if self._spark.catalog.tableExists(self._name)
                else {}
            )
            may_be_stale = self._in_memory or not properties
            if may_be_stale and (snapshot := self._backup.newer_than(properties)):
                properties = self._restore(*snapshot)
            if not properties:
                properties = {**self._initial, IDENTITY: uuid.uuid4().hex, CHANGES: "0"}
                self._create(properties)
                if self._in_memory:
                    self._backup.save(properties, {}, [])
            if _UNFINISHED_PROPERTY in properties:
                self._finish(
                    properties, *json.loads(properties.pop(_UNFINISHED_PROPERTY))
                )
            self._opened = properties
            return properties

    def partitions(self, days: Collection[str] | None = None) -> list[Partition]:
        """List the partitions of an open table, optionally filtered by date."""
        partition_spec = (
            f"PARTITION ({DAY} = '{min(days)}')" if days and len(days) == 1 else ""
        )
        rows = self._spark.sql(
            f"SHOW PARTITIONS {self._name} {partition_spec}"
        ).collect()
        partitions = (Partition.named(name) for (name,) in rows)
        return [p for p in partitions if days is None or p.day in days]

    def change(
        self,
        locations: Mapping[Partition, str],
        replaced: Collection[Partition],
        properties: Mapping[str, str],
    ) -> None:
        """Add partitions at `locations`, drop `replaced` ones and set properties in one change.

        The table must be open. Locations are relative to the table directory. A partition in both
        `locations` and `replaced` is relocated.
        """
        replaced = set(replaced)
        operations = (
            {str(p): path for p, path in locations.items() if p not in replaced},
            {str(p): path for p, path in locations.items() if p in replaced},
            [str(p) for p in replaced - locations.keys()],
        )
        with _LOCK:
            properties = {**properties, CHANGES: str(self.next_change)}
            self._alter(
                f"SET TBLPROPERTIES {_format_properties({**properties, _UNFINISHED_PROPERTY: json.dumps(operations)})}"
            )
            self._opened = self._opened | properties
            self._finish(self._opened, *operations)

    def _finish(
        self,
        properties: dict,
        added: dict[str, str],
        moved: dict[str, str],
        dropped: list[str],
    ) -> None:
        self._add(added)
        for spec, path in moved.items():
            self._alter(f"{spec} SET {self._location(path)}")
        if dropped:
            self._alter(f"DROP IF EXISTS {', '.join(dropped)}")
        if self._in_memory:
            self._backup.save(properties, added | moved, dropped)
        self._alter(f"UNSET TBLPROPERTIES IF EXISTS ('{_UNFINISHED_PROPERTY}')")

    def _create(self, properties: dict[str, str]) -> None:
        database = self._name.partition(".")[0]
        parent_uri = self._folder.uri.rpartition("/")[0]
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(parent_uri)}"
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} ({self._schema.toDDL()}) USING parquet"
            f" PARTITIONED BY ({DAY} DATE, {BUCKET} INT, {LOAD} BIGINT)"
            f" LOCATION {_quote_sql_string(self._folder.uri)} TBLPROPERTIES {_format_properties(properties)}"
        )

    def _restore(
        self, properties: dict[str, str], locations: dict[str, str]
    ) -> dict[str, str]:
        self._create({**properties, CHANGES: "-1"})
        if stale_partitions := self.partitions():
            self._alter(f"DROP {', '.join(map(str, stale_partitions))}")
        self._add(locations)
        self._alter(f"SET TBLPROPERTIES {_format_properties(properties)}")
        return properties

    def _add(self, locations: dict[str, str]) -> None:
        if locations:
            clauses = (
                f"{spec} {self._location(path)}" for spec, path in locations.items()
            )
            self._alter(f"ADD IF NOT EXISTS {' '.join(clauses)}")

    def _properties(self) -> dict[str, str]:
        return dict(self._spark.sql(f"SHOW TBLPROPERTIES {self._name}").collect())

    def _location(self, relative_path: str) -> str:
        return f"LOCATION {_quote_sql_string(f'{self._folder.uri}/{relative_path}')}"

    def _alter(self, clause: str) -> None:
        self._spark.sql(f"ALTER TABLE {self._name} {clause}")


class _Backup:
    """Snapshots of a table's properties and partition locations.

    Writes alternate between two files so that one is always complete.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def newer_than(self, properties: Mapping[str, str]) -> list[dict] | None:
        """Return the saved properties and locations if newer than `properties`, otherwise None."""
        current_version = int(properties.get(CHANGES, -1))
        (backup_version,) = self._folder.read_lines(self._file(current_version + 1), 1)
        if properties and int(backup_version or -1) <= current_version:
            return None
        snapshot = self._newest()
        return snapshot if int(snapshot[0][CHANGES]) > current_version else None

    def save(
        self, properties: dict, new_locations: dict[str, str], dropped: Iterable[str]
    ) -> None:
        """Apply a change to the latest snapshot and write the result."""
        locations = self._newest()[1] | new_locations
        version = properties[CHANGES]
        for spec in dropped:
            locations.pop(spec, None)
        snapshot_json = json.dumps([properties, locations])
        self._folder.write_lines(self._file(int(version)), version, snapshot_json)

    def _newest(self) -> list[dict]:
        snapshots = [[{CHANGES: "-1"}, {}]]
        for slot in (0, 1):
            with suppress(json.JSONDecodeError):
                snapshots.append(
                    json.loads(self._folder.read_lines(self._file(slot), 2)[1])
                )
        return max(snapshots, key=lambda snapshot: int(snapshot[0][CHANGES]))

    @staticmethod
    def _file(version: int) -> str:
        return f"_catalog-{version % 2}"


def _format_properties(properties: Mapping[str, str]) -> str:
    pairs = (
        f"{_quote_sql_string(key)} = {_quote_sql_string(value)}"
        for key, value in properties.items()
    )
    return f"({', '.join(pairs)})"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
