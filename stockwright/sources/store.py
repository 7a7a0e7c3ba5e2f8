"""Table storage for jobs: a read-only export, overlaid with subsequent writes.

A table is a list of immutable Parquet folders. Every write creates a new folder, and nothing is overwritten or
deleted. Once all writes in a step (a transaction) succeed, a small JSON index of each table's current folders is
committed with an atomic rename. A job that fails mid-step therefore leaves every table unchanged and is safe to
rerun. Concurrent writers are not supported.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, wait
from contextlib import contextmanager
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.periods import DateTimeLike, as_datetime
from stockwright.schema import Table
from stockwright.sources.folders import Folder
from stockwright.staging import (
    estimate_row_count,
    fits_one_task,
    run_in_background,
    new_staging_path,
    get_shuffle_partitions,
)

# Placeholder for the exported dataset in a table's folder list.
_EXPORT_MARKER = "<export>"
_PARTITION_COLUMN = "partition"
_COMPRESSION = "zstd"

# Partitions that accumulate more small files than this are compacted when they are rewritten.
_SMALL_FILES_PER_PARTITION = 8
# A task splits its rows across every partition it writes, so this threshold is well below the rows per task.
_SMALL_FILE_ROWS = 25_000

_Folders = list[str]


class Store:
    """Table store backed by a read-only ``data_dir`` and a ``store_dir`` that receives all writes."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None = None,
        run_time: DateTimeLike | None = None,
    ):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.folder = Folder(spark, str(store_dir or new_staging_path(spark, "store")))
        self._run_time = run_time
        self._writes: dict[str, Future[_Folders]] = {}
        self._in_step = False
        self._load_index()

    @property
    def run_time(self) -> datetime:
        """The timestamp for new rows: the configured run time, or the current time by default."""
        return as_datetime(self._run_time or datetime.now())

    def has(self, table: Table) -> bool:
        """Return whether the table was exported or has been written."""
        return (
            table.exported or table.name in self._tables or table.name in self._writes
        )

    def read(
        self, table: Table, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Return a snapshot of the table with its declared schema. Later writes do not affect it.

        If ``partitions`` is given, all other partitions are pruned. Unpartitioned rows from appends or
        the export are always included.
        """
        folders = self._folders(table)
        return self._scan(
            table,
            folders if partitions is None else _prune_folders(folders, partitions),
        )

    def read_export(self, table: Table) -> DataFrame:
        """Return the table as it was exported, before any job changed it."""
        return self._scan(table, [_EXPORT_MARKER])

    def partitions(self, table: Table) -> list[str]:
        """Return the table's existing partition values as strings."""
        return sorted(
            {_parse_partition_name(folder) for folder in self._folders(table)} - {""}
        )

    def partitions_of(self, table: Table, df: DataFrame) -> list:
        """Collect the distinct ``table`` partition values in ``df``. Their count is bounded by date range or config."""
        return [
            value for (value,) in df.select(self._partition(table)).distinct().collect()
        ]

    def unseen(self, ledger: Table, df: DataFrame) -> DataFrame:
        """Return rows whose key is not in ``ledger``, scanning only their min/max range of the first key column."""
        if not self.has(ledger):
            return df
        min_key, max_key = df.agg(F.min(ledger.key[0]), F.max(ledger.key[0])).first()
        in_range_df = self.read(ledger).filter(
            F.col(ledger.key[0]).between(min_key, max_key)
        )
        return df.join(in_range_df, list(ledger.key), "left_anti")

    def state_of(self, *tables: Table) -> str:
        """Return a fingerprint that changes when any of the tables is written. Save it as a mark to detect staleness."""
        return hashlib.sha256(
            json.dumps(list(map(self._folders, tables))).encode()
        ).hexdigest()

    def mark(self, name: str) -> int | str | None:
        """Return a state value saved by an earlier step, such as the last assigned ID."""
        return self._marks.get(name)

    def set_mark(self, name: str, value: int | str) -> None:
        with self.step():
            self._marks[name] = value

    @contextmanager
    def step(self) -> Iterator[None]:
        """Open a transaction whose writes run concurrently and commit atomically.

        Reads within the step see its earlier writes. A nested step joins the outer one.
        """
        if self._in_step:
            yield
            return
        self._in_step = True
        try:
            yield
            self._publish()
        except BaseException:
            wait(self._writes.values())
            self._writes.clear()
            self._load_index()
            raise
        finally:
            self._in_step = False

    def wait_for(self, *tables: Table) -> None:
        """Block until pending writes to ``tables`` finish. They remain uncommitted until the step ends."""
        for table in tables:
            self._folders(table)

    def append(self, table: Table, df: DataFrame) -> None:
        self._start(table, lambda old_folders: [*old_folders, *self._write(table, df)])

    def append_missing(self, table: Table, df: DataFrame) -> None:
        """Append rows whose key is not in the table yet."""
        self.append(table, df.join(self.read(table), list(table.key), "left_anti"))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._start(
            table,
            lambda old_folders: self._write(
                table, df, partitioned=bool(table.partition)
            ),
        )

    def rewrite(
        self,
        table: Table,
        partitions: Sequence[object],
        transform_fn: Callable[[DataFrame], DataFrame],
        split_fn: Callable[[DataFrame], tuple[DataFrame, DataFrame]] | None = None,
    ) -> None:
        """Apply ``transform_fn`` to the rows ``read`` returns for ``partitions``, and overwrite only those rows.

        The optional ``split_fn`` separates the rows to transform from the rows to copy unchanged.
        """

        def write_partitions(old_folders: _Folders) -> _Folders:
            affected_folders = _prune_folders(old_folders, partitions)
            unchanged_folders = sorted(set(old_folders).difference(affected_folders))
            existing_df = self._scan(table, affected_folders)
            if split_fn is None:
                return [
                    *unchanged_folders,
                    *self._write(table, transform_fn(existing_df), partitioned=True),
                ]
            affected_df, unchanged_df = split_fn(existing_df)
            copied_df = self._in_partitions(
                table,
                unchanged_df,
                gather=self._are_scattered(table, existing_df, affected_folders),
            )
            return [
                *unchanged_folders,
                *self._write(
                    table, transform_fn(affected_df), partitioned=True, copied=copied_df
                ),
            ]

        if partitions:
            self._start(table, write_partitions)

    def upsert(
        self, table: Table, df: DataFrame, partitions: Sequence[object] | None = None
    ) -> None:
        """Upsert ``df`` by key, rewriting the partitions that its rows belong to."""
        df = table.conform(df, self.run_time)
        partitions = self.partitions_of(table, df) if partitions is None else partitions
        self.rewrite(
            table,
            partitions,
            lambda existing_df: existing_df.join(
                df, list(table.key), "left_anti"
            ).unionByName(df),
        )

    def _start(self, table: Table, write_fn: Callable[[_Folders], _Folders]) -> None:
        with self.step():
            old_folders = self._folders(table)
            self._writes[table.name] = run_in_background(
                self.spark, lambda: write_fn(old_folders)
            )

    def _folders(self, table: Table) -> _Folders:
        if table.name in self._writes:
            return self._writes[table.name].result()
        return self._tables.get(table.name, [_EXPORT_MARKER] if table.exported else [])

    def _partition(self, table: Table) -> Column:
        return F.expr(table.partition.format(buckets=self._buckets))

    def _scan(self, table: Table, folders: _Folders) -> DataFrame:
        if not folders:
            null_columns = ", ".join(
                f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
            )
            return self.spark.sql(f"SELECT {null_columns} WHERE false")
        store_paths = [
            self.folder.path(folder) for folder in folders if folder != _EXPORT_MARKER
        ]
        export_paths = (
            [f"{self.data_dir}/{table.name}.parquet"]
            if _EXPORT_MARKER in folders
            else []
        )
        scans = (
            self.spark.read.schema(table.ddl).parquet(*paths)
            for paths in (store_paths, export_paths)
            if paths
        )
        return reduce(DataFrame.unionByName, scans)

    def _are_scattered(
        self, table: Table, existing_df: DataFrame, folders: _Folders
    ) -> bool:
        """Return whether copying the rows in ``folders`` without a shuffle could produce many small files.

        Each task writes one file per table partition in its input. For unpartitioned data, these task/partition
        pairs are counted, unless the data is small enough that shuffling is cheaper than counting.
        """
        if all(map(_parse_partition_name, folders)):
            num_files = len(existing_df.inputFiles())
            num_partitions = len(folders)
        elif fits_one_task(existing_df):
            return True
        else:
            task_partitions_df = existing_df.select(
                F.spark_partition_id(), self._partition(table).alias(_PARTITION_COLUMN)
            ).distinct()
            num_files, num_partitions = task_partitions_df.agg(
                F.count("*"), F.count_distinct(_PARTITION_COLUMN)
            ).first()
        return (
            num_files
            > _SMALL_FILES_PER_PARTITION * num_partitions
            + estimate_row_count(existing_df) // _SMALL_FILE_ROWS
        )

    def _in_partitions(self, table: Table, df: DataFrame, gather: bool) -> DataFrame:
        df = table.conform(df, self.run_time).withColumn(
            _PARTITION_COLUMN, self._partition(table)
        )
        # Rebalancing coalesces small partitions into few files and splits skewed ones across tasks.
        return df.hint("rebalance", _PARTITION_COLUMN) if gather else df

    def _write(
        self,
        table: Table,
        df: DataFrame,
        partitioned: bool = False,
        copied: DataFrame | None = None,
    ) -> _Folders:
        folder = f"tables/{table.name}/{uuid.uuid4().hex}"
        if not partitioned:
            table.conform(df, self.run_time).write.parquet(self.folder.path(folder))
            return [folder]
        partitioned_df = self._in_partitions(
            table, df, gather=not table.arrives_in_order
        )
        if copied is not None:
            partitioned_df = partitioned_df.unionByName(copied)
        partitioned_df.write.parquet(
            self.folder.path(folder),
            partitionBy=_PARTITION_COLUMN,
            compression=_COMPRESSION,
        )
        return [
            f"{folder}/{name}"
            for name in self.folder.names(f"{folder}/{_PARTITION_COLUMN}=*")
        ]

    def _load_index(self) -> None:
        latest_file = self.folder.last_name("index/*.json")
        index = (
            json.loads(self.folder.read_text(f"index/{latest_file}"))
            if latest_file
            else {}
        )
        self._version = index.get("version", 0)
        self._buckets = index.get("buckets", get_shuffle_partitions(self.spark))
        self._marks = index.get("marks", {})
        self._tables = index.get("tables", {})

    def _publish(self) -> None:
        self._tables.update(
            {name: future.result() for name, future in self._writes.items()}
        )
        self._writes.clear()
        self._version += 1
        index = {
            "version": self._version,
            "buckets": self._buckets,
            "marks": self._marks,
            "tables": self._tables,
        }
        self.folder.create_text(
            f"index/{self._version:010d}.json", json.dumps(index, indent=1)
        )


def _prune_folders(folders: _Folders, partitions: Iterable[object]) -> _Folders:
    """Return the folders that may contain rows for ``partitions``, including unpartitioned folders."""
    partition_names = {"", *map(str, partitions)}
    return [
        folder for folder in folders if _parse_partition_name(folder) in partition_names
    ]


def _parse_partition_name(folder: str) -> str:
    return folder.partition(f"/{_PARTITION_COLUMN}=")[2]
