"""Atomic, idempotent writes to partitioned catalog tables.

Each write is an ordinary Spark write to a new directory, committed by registering its partition
locations in the catalog. Files are never overwritten, so failed writes are invisible and running
queries are unaffected. Reads use `spark.table`, and Spark prunes partitions:

- by UTC date;
- by symbol bucket, except in appended loads, where bucketing would create many small files;
- by load. A date's appended loads are compacted as they accumulate, which limits a day of polls to
  a few dozen partitions.

Files are sorted by symbol and time and use small pages, so Parquet's page index also skips most
rows of other symbols within a file.
"""

import hashlib
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Collection, Hashable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import NamedTuple, Protocol
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.functions.times import utc_date
from candlemill.plans.scratch import cached
from candlemill.plans.timeline import Transform, task_count
from candlemill.sources.catalog import (
    BUCKET,
    CHANGES,
    DAY,
    IDENTITY,
    LOAD,
    NULL_PARTITION,
    CatalogEntry,
    Partition,
)
from candlemill.sources.files import Folder
from candlemill.sources.leftovers import OwnFolders

BAR_KEY = ("sym", "s")
FILE, ROW_IN_FILE = "_file", "_row_in_file"

# A date's appended loads are compacted in load ID ranges of these sizes, smaller ranges first.
MERGE_RUNS = (256, 16)

_ANY_SYMBOL_BUCKET = -1
_BUCKETS_PROPERTY = "candlemill.buckets"
_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")
_SALT_RANGE = 1 << 20
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "512",
    "parquet.page.size": str(64 << 10),
}
# Used for long-lived files only. Appended loads are written often and compacted soon afterwards.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class Store(Protocol):
    """The interface that jobs use for both catalog tables and SQL database tables."""

    def create(self) -> None: ...

    def has_load(self, label: str) -> bool: ...

    def append(self, rows: DataFrame, label: str = "") -> None: ...

    def read(
        self, since: date | None = None, symbols: Sequence[str] | None = None
    ) -> DataFrame: ...


class _WriteResult(NamedTuple):
    """The output directory of a write and the location of each partition in it."""

    folder: str
    places: dict[Partition, str]


@dataclass(frozen=True)
class Table:
    """A catalog table that supports one writer at a time.

    A write's label is its idempotency key. A label such as `source#7` or `source#7.2` also covers
    all lower sequence numbers from that source, so each stream needs only one table property.

    Attributes:
        name: the qualified SQL name, `database.table`.
        path: the directory that holds the data files.
        schema: the columns, in storage and read order.
        key: the unique key columns, which must determine the date and symbol; required by `upsert`.
        time: the timestamp column from which the partition date is derived, if any.
        buckets: the number of symbol buckets; used only when the table is created.
    """

    spark: SparkSession
    name: str
    path: str
    schema: StructType
    key: tuple[str, ...] = ()
    time: str | None = "s"
    buckets: int = 1

    def create(self) -> None:
        """Create the table and its database if they do not exist. Existing rows are preserved."""
        self._entry.open()

    def is_new(self) -> bool:
        """Return whether the table has never been written to, even by an empty load."""
        return self._entry.open()[CHANGES] == "0"

    def has_load(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return _has_label(self._entry.open(), label)

    def next_label(self) -> str:
        """Return a label for writes preceding this table's next commit. It is stable until then."""
        properties = self._entry.open()
        return f"{properties[IDENTITY]}#{properties[CHANGES]}"

    def partitions(self) -> list[Partition]:
        """List the partitions registered in the catalog."""
        self.create()
        return self._entry.partitions()

    def read(
        self, since: date | None = None, symbols: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the table as of query execution, optionally filtered by start date and symbols."""
        return self._select(f"{DAY} >= DATE '{since}'" if since else "true", symbols)

    def read_days(
        self, days: Iterable[date | str], symbols: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the rows for the given UTC dates."""
        date_literals = ", ".join(f"DATE '{day}'" for day in days)
        return self._select(
            f"{DAY} IN ({date_literals})" if date_literals else "false", symbols
        )

    def read_files(
        self, days: Iterable[date | str], symbols: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the given dates from the current files, adding each row's file path and index."""
        uris = self.read_days(days, symbols).inputFiles()
        files = [_GLOB_METACHARACTERS.sub(r"\\\g<0>", unquote(uri)) for uri in uris]
        metadata = {
            FILE: F.col("_metadata.file_path"),
            ROW_IN_FILE: F.col("_metadata.row_index"),
        }
        if not files:
            return self.read_days([]).withColumns(
                {FILE: F.lit(""), ROW_IN_FILE: F.lit(0)}
            )
        rows = self.spark.read.schema(self.schema).parquet(*files).withColumns(metadata)
        return rows if symbols is None else rows.where(F.col("sym").isin(list(symbols)))

    def append(self, rows: DataFrame, label: str = "", arranged: bool = False) -> None:
        """Append rows and compact their dates' earlier loads if due. Other dates are unaffected."""
        if self.has_load(label):
            return
        result = self._write(rows, bucketed=False, arranged=arranged)
        self._publish(result, [], label)
        latest_load = max((p.load for p in result.places), default=0)
        if latest_load >= min(MERGE_RUNS):
            partitions = self._entry.partitions({p.day for p in result.places})
            for group in _group_partitions(
                partitions, lambda p: _compaction_key(p, latest_load)
            ):
                if len(group) > 1:
                    self._merge(group, bucketed=False)

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Upsert rows by key, rewriting only the affected dates and buckets."""
        if not self.key:
            raise ValueError(f"{self.name} has no key to upsert by")
        if self.has_load(label):
            return
        with cached(self._placed(rows, bucketed=True)) as rows:
            if (affected := self._touched_by(rows)) is None:
                return
            retained = self._rows_of(affected).join(rows, list(self.key), "anti")
            result = self._write(
                retained.unionByName(rows.drop(DAY, BUCKET)), bucketed=True
            )
        self._publish(result, affected, label)

    def revise(self, scope: DataFrame, keep: Transform, arranged: DataFrame) -> None:
        """Rewrite the dates and buckets in which `scope` has rows.

        Existing rows are filtered by `keep` and unioned with `arranged`. The `arranged` rows must
        belong to those dates and buckets, and are written without a shuffle.
        """
        self.create()
        if (affected := self._touched_by(self._dated(scope, bucketed=True))) is None:
            return
        retained = self._placed(keep(self._rows_of(affected)), bucketed=True)
        rows = (
            retained.hint("rebalance", DAY, BUCKET)
            .drop(DAY, BUCKET)
            .unionByName(arranged)
        )
        self._publish(self._write(rows, bucketed=True, arranged=True), affected)

    def replace(self, rows: DataFrame, label: str = "", arranged: bool = False) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself.

        If `arranged` is set, the rows are already partitioned and are written without a shuffle.
        """
        if not self.has_load(label):
            result = self._write(rows, bucketed=True, arranged=arranged)
            self._publish(result, self._entry.partitions(), label)

    def arrangement(self, sample: DataFrame, size: Column | int = 1) -> Transform:
        """Return a transform that repartitions upstream data by date and bucket for writing.

        Each task gets adjacent dates or part of a large date. Date sizes are estimated from
        `sample`, where each row represents `size` rows. The estimate affects only load balancing.
        """
        day = utc_date(self.time).alias(DAY)
        dates = (
            sample.groupBy(day)
            .agg(F.sum(F.lit(size)).alias("n"))
            .dropna()
            .toArrow()
            .sort_by(DAY)
        )
        if not len(dates):
            return lambda rows: rows
        sizes = dates["n"].to_numpy()
        n_tasks = task_count(self.spark, int(sizes.sum()))
        first_task, span = (
            n * n_tasks // sizes.sum() for n in (np.cumsum(sizes) - sizes, sizes)
        )
        task_ranges = pa.table({DAY: dates[DAY], "_first": first_task, "_width": span})

        def repartition(rows: DataFrame) -> DataFrame:
            salt = (
                F.pmod(F.xxhash64("sym", self.time), F.lit(_SALT_RANGE)) / _SALT_RANGE
            )
            position = (self._bucket() + salt) / self._n_buckets
            task = F.zeroifnull(
                F.col("_first") + F.floor(F.col("_width") * position)
            ).cast("int")
            task_lookup = F.broadcast(rows.sparkSession.createDataFrame(task_ranges))
            joined = rows.select("*", day).join(task_lookup, DAY, "left")
            return joined.repartitionById(n_tasks, task).select(*rows.columns)

        return repartition

    def drop_days(self, days: Iterable[date | str]) -> None:
        """Drop the partitions for the given UTC dates."""
        self.create()
        dropped = self._entry.partitions(set(map(str, days)))
        self._entry.change({}, dropped, {})
        self._own_folders.vacated(dropped)

    def compact(self) -> None:
        """Compact dates that have multiple partitions per bucket or are not yet bucketed."""
        unbucketed = {_ANY_SYMBOL_BUCKET} if self._n_buckets > 1 else set()
        to_compact = [
            partition
            for day_partitions in _group_partitions(self.partitions(), lambda p: p.day)
            if len({p.bucket for p in day_partitions} - unbucketed)
            < len(day_partitions)
            for partition in day_partitions
        ]
        if to_compact:
            self._merge(to_compact, bucketed=True)

    def unused_folders(self) -> list[str]:
        """List directories from earlier writes that are no longer referenced and can be expired."""
        self.create()
        pending_prefix = f"{self._entry.next_change:09d}"
        root = self._folder.uri
        in_use = {file.split("/")[-4] for file in self.read().inputFiles()}
        candidates = (
            name for name in self._folder.find("[0-9]*-*") if name < pending_prefix
        )
        return [f"{root}/{name}" for name in candidates if name not in in_use]

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _own_folders(self) -> OwnFolders:
        return OwnFolders(self.spark, self._folder)

    @cached_property
    def _entry(self) -> CatalogEntry:
        initial_properties = {_BUCKETS_PROPERTY: str(self.buckets)}
        return CatalogEntry(
            self.spark, self.name, self._folder, self.schema, initial_properties
        )

    @cached_property
    def _n_buckets(self) -> int:
        return int(self._entry.open()[_BUCKETS_PROPERTY])

    def _select(
        self, condition: str, symbols: Sequence[str] | None = None
    ) -> DataFrame:
        self.create()
        rows = self.spark.table(self.name).where(condition)
        if symbols is not None:
            buckets = {
                zlib.crc32(symbol.encode()) % self._n_buckets for symbol in symbols
            }
            rows = rows.where(F.col(BUCKET).isin(_ANY_SYMBOL_BUCKET, *buckets))
            rows = rows.where(F.col("sym").isin(list(symbols)))
        return rows.drop(DAY, BUCKET, LOAD)

    def _rows_of(self, partitions: Collection[Partition]) -> DataFrame:
        if not partitions:
            return self._select("false")
        name_sql = f"concat_ws('/', coalesce(string({DAY}), '{NULL_PARTITION}'), {BUCKET}, {LOAD})"
        names = ", ".join("'{}/{}/{}'".format(*p) for p in partitions)
        min_load = min(p.load for p in partitions)
        return self._select(f"{LOAD} >= {min_load} AND {name_sql} IN ({names})")

    def _touched_by(self, rows: DataFrame) -> list[Partition] | None:
        """Return the partitions that may contain these rows' keys, or None if there are no rows."""
        day = F.coalesce(F.col(DAY).cast("string"), F.lit(NULL_PARTITION))
        day_buckets = set(rows.select(day, BUCKET).distinct().collect())
        if not day_buckets:
            return None
        partitions = self._entry.partitions({day for day, _ in day_buckets})
        return [
            p
            for p in partitions
            if p.bucket == _ANY_SYMBOL_BUCKET or p[:2] in day_buckets
        ]

    def _merge(self, partitions: Collection[Partition], bucketed: bool) -> None:
        """Compact partitions, reusing each date's latest load ID because no new data is added."""
        latest_loads = dict(sorted((p.day, p.load) for p in partitions))
        folder, locations = self._write(self._rows_of(partitions), bucketed)
        compacted = {
            p._replace(load=latest_loads[p.day]): path for p, path in locations.items()
        }
        self._publish(_WriteResult(folder, compacted), partitions)

    def _publish(
        self, result: _WriteResult, replaced: Collection[Partition], label: str = ""
    ) -> None:
        self._entry.change(result.places, replaced, _label_to_property(label))
        self._own_folders.vacated(replaced)
        self._own_folders.published(*result)

    def _bucket(self) -> Column:
        return F.zeroifnull(F.crc32("sym") % self._n_buckets)

    def _placed(self, rows: DataFrame, bucketed: bool) -> DataFrame:
        """Cast rows to the table schema and add the date and bucket partition columns."""
        casts = (
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) `{f.name}`"
            for f in self.schema
        )
        return self._dated(rows.selectExpr(*casts), bucketed)

    def _dated(self, rows: DataFrame, bucketed: bool) -> DataFrame:
        day = utc_date(self.time) if self.time else F.lit(None).cast("date")
        bucket = F.lit(_ANY_SYMBOL_BUCKET)
        if bucketed and self._n_buckets > 1:
            bucket = self._bucket()
        return rows.withColumns({DAY: day, BUCKET: bucket})

    def _write(
        self, rows: DataFrame, bucketed: bool, arranged: bool = False
    ) -> _WriteResult:
        """Write the next load to a new directory. The table must already be open.

        Rebalancing splits large dates and coalesces small ones. It requires adaptive execution,
        which is disabled for micro-batches, but those rarely span more than one date anyway.
        """
        load_id = self._entry.next_change
        folder = self._own_folders.new_name(load_id)
        rows = self._placed(rows, bucketed)
        if (
            not arranged
            and rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        ):
            rows = rows.hint("rebalance", DAY, BUCKET)
        sort_cols = [name for name in ("sym", self.time) if name in self.schema.names]
        writer = rows.sortWithinPartitions(DAY, BUCKET, *sort_cols).write.partitionBy(
            DAY, BUCKET
        )
        options = self._parquet_options() | (_COMPRESSION_OPTIONS if bucketed else {})
        writer.options(**options).parquet(f"{self.path}/{folder}")
        locations = {
            Partition.named(f"{path.removeprefix(f'{folder}/')}/{LOAD}={load_id}"): path
            for path in self._folder.find(f"{folder}/{DAY}=*/{BUCKET}=*")
        }
        return _WriteResult(folder, locations)

    def _parquet_options(self) -> dict[str, str]:
        """Return Parquet options. Indicators rarely repeat, so they skip dictionary encoding."""
        indicators = set(self.schema.names) & set(schemas.INDICATOR_COLUMNS)
        return _SMALL_PAGE_OPTIONS | {
            f"parquet.enable.dictionary#{name}": "false" for name in indicators
        }


def _compaction_key(partition: Partition, latest_load: int) -> Hashable:
    """Return an appended partition's largest completed load ID range, else the partition itself."""
    for range_size in MERGE_RUNS if partition.bucket == _ANY_SYMBOL_BUCKET else ():
        if partition.load // range_size < latest_load // range_size:
            return partition.day, f"{range_size}x{partition.load // range_size}"
    return partition


def _group_partitions(
    partitions: Iterable[Partition], key: Callable[[Partition], Hashable]
) -> Iterable[list[Partition]]:
    groups = defaultdict(list)
    for partition in partitions:
        groups[key(partition)].append(partition)
    return groups.values()


def _label_to_property(label: str) -> dict[str, str]:
    """Convert a label to a property, hashing the source because Spark redacts secret-like keys."""
    source, _, sequence = label.partition("#")
    key = f"candlemill.loaded.{hashlib.sha256(source.encode()).hexdigest()[:24]}"
    return (
        {key: ".".join(map(str, _parse_sequence_numbers(sequence or "0")))}
        if label
        else {}
    )


def _has_label(properties: dict[str, str], label: str) -> bool:
    return any(
        key in properties
        and _parse_sequence_numbers(properties[key])
        >= _parse_sequence_numbers(sequence)
        for key, sequence in _label_to_property(label).items()
    )


def _parse_sequence_numbers(sequence: str) -> list[int]:
    return [int(number) for number in sequence.split(".")]
