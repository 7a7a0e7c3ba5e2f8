"""List, read and write CSV and JSON files in the landing folder. Landed files are never moved or deleted.

A file can be moved directly into the folder, or into a day subfolder such as ``2025-03-01``. Its modification
time is then used as ``received_at``. ``write_deliveries`` instead writes deliveries that already have an ID to
their day folder, encoding the timestamp, ID and source name in the file name. Other subfolders are ignored.

Files are listed and read on the executors with Arrow filesystems. Spark's built-in file sources skip
empty files, names that start with an underscore and, when streaming, previously seen names;
all of these must be recorded in the ledger.
"""

import codecs
import hashlib
import re
import time
import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockwright.sources.blocks import csv_blocks, json_blocks
from stockwright.sources.folders import Folder
from stockwright.sources.records import ORIGIN_COLUMNS, file_format
from stockwright.staging import parallelism

# Metadata listed for each file or day folder. Folder names end in a slash.
LISTING_COLUMNS = ["name", "size", "modified_at"]

BLOCK_BYTES = 256 << 10

# Generated file names are URL-encoded. Names over the length limit are split across nested subfolders.
_LANDED_NAME_PATTERN = r"(?s)\A(\d{4}-\d\d-\d\d \d\d:\d\d:[\d.]+)_(-?\d+)_(.*)"
_NAME_SEGMENT_SEPARATOR = "/~"
_MAX_NAME_LENGTH = 200
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"

_LISTING_SCHEMA = "name string, size bigint, modified_at timestamp_ntz"
_ARROW_LISTING_SCHEMA = pa.schema(
    [("name", pa.string()), ("size", pa.int64()), ("modified_at", pa.timestamp("us"))]
)
_MAX_BATCH_ROWS = 10_000
_MAX_BATCH_BYTES = 4 << 20

# A folder modified more recently than this may change again without its mtime advancing.
_MIN_FOLDER_AGE_NS = 60 * 10**9


def write_deliveries(deliveries_df: DataFrame, folder: str) -> None:
    """Write each delivery to its own file, skipping files that already exist."""
    encoded_name = F.url_encode(
        F.concat_ws(
            "_", F.col("received_at").cast("string"), "delivery_id", "source_name"
        )
    )
    name = F.regexp_replace(
        encoded_name, f"(.{{{_MAX_NAME_LENGTH}}})(?=.)", f"$1{_NAME_SEGMENT_SEPARATOR}"
    )
    files_df = deliveries_df.select(
        F.concat_ws("/", F.col("received_at").cast("date"), name).alias("name"),
        "payload",
    )
    spark = deliveries_df.sparkSession
    Folder(spark, str(folder)).make()
    write_fn = partial(_write_files, _resolve_uri(spark, folder))
    # Repartition explicitly, because the cost depends on the file count rather than the input size.
    repartitioned_df = files_df.repartition(parallelism(spark), "name")
    repartitioned_df.mapInArrow(write_fn, "name string").write.format("noop").mode(
        "append"
    ).save()


def list_entries(spark: SparkSession, folder: str) -> DataFrame:
    """List the top-level files and day folders in the landing folder."""
    uri = _resolve_uri(spark, folder)
    return spark.range(1, numPartitions=1).mapInArrow(
        lambda _: _list_top_level(uri), _LISTING_SCHEMA
    )


def stream_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``list_entries`` as a stream, with one micro-batch per trigger. Listing runs only on executors."""
    spark.dataSource.register(LandingFolderDataSource)
    return spark.readStream.load(
        _resolve_uri(spark, folder), LandingFolderDataSource.name()
    )


def is_folder() -> Column:
    return F.col("name").endswith("/")


def expand_day_folders(listing_df: DataFrame, folder: str) -> DataFrame:
    """Extend a listing with the files in its day folders, listed in parallel, and derive ``ORIGIN_COLUMNS``."""
    spark = listing_df.sparkSession
    listing_df = listing_df.repartition(parallelism(spark), "name").mapInArrow(
        partial(_list_day_folders, _resolve_uri(spark, folder)), _LISTING_SCHEMA
    )
    relative_name = F.regexp_replace("name", rf"\A{_DATE_PATTERN}/", "")
    decoded_name = F.try_url_decode(
        F.replace(relative_name, F.lit(_NAME_SEGMENT_SEPARATOR), F.lit(""))
    )
    received_at = F.regexp_extract(decoded_name, _LANDED_NAME_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    delivery_id = F.regexp_extract(decoded_name, _LANDED_NAME_PATTERN, 2).try_cast(
        "bigint"
    )
    has_metadata = received_at.isNotNull() & delivery_id.isNotNull()
    return listing_df.where(has_metadata | ~relative_name.contains("/")).select(
        *LISTING_COLUMNS,
        F.when(has_metadata, delivery_id)
        .otherwise(F.xxhash64(*LISTING_COLUMNS))
        .alias("delivery_id"),
        F.when(has_metadata, received_at)
        .otherwise(F.col("modified_at"))
        .alias("received_at"),
        F.when(has_metadata, F.regexp_extract(decoded_name, _LANDED_NAME_PATTERN, 3))
        .otherwise(relative_name)
        .alias("source_name"),
    )


def read_blocks(
    listing_df: DataFrame, folder: str, code_page: str | None = None
) -> DataFrame:
    """Read CSV and JSON files of any size in parallel, splitting them into blocks (see ``blocks``).

    The ``digest`` of a file's last ``part`` covers the whole file. Non-UTF-8 files that are valid in ``code_page``
    are transcoded and flagged as ``converted``. Files that cannot be opened yield no blocks, so the next load
    retries them. Spark cannot estimate the size of the result, so stage it before any join.
    """
    if code_page:
        codecs.lookup(code_page)
    spark = listing_df.sparkSession
    files_df = listing_df.select(
        *ORIGIN_COLUMNS, "name", file_format().alias("file_format")
    ).repartition(parallelism(spark), "name")
    block_ddl = "part bigint, records_before bigint, payload binary, digest string, converted boolean"
    schema = StructType([*files_df.schema, *StructType.fromDDL(block_ddl)])
    return files_df.mapInArrow(
        partial(
            _read_files, _resolve_uri(spark, folder), to_arrow_schema(schema), code_page
        ),
        schema,
    )


class LandingFolderDataSource(DataSource):
    """Streaming data source used by ``stream_entries``."""

    @classmethod
    def name(cls) -> str:
        return "landing_folder"

    def schema(self) -> str:
        return _LISTING_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _LandingStreamReader(self.options["path"])


class _LandingStreamReader(DataSourceStreamReader):
    """Stream reader whose offsets are poll timestamps. The loader uses its own tables to detect new files."""

    def __init__(self, uri: str):
        self.uri = uri

    def initialOffset(self) -> dict:
        return {"time": 0}

    def latestOffset(self) -> dict:
        return {"time": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(self.uri)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _list_top_level(partition.value)


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Resolve the folder to a URI as Spark would, so that tasks never mistake a schemeless path for a local one."""
    landing_folder = Folder(spark, str(folder))
    if not landing_folder.exists("."):
        raise FileNotFoundError(f"There is no landing folder {folder}.")
    return landing_folder.uri()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("payload", b""))
        if batch_bytes >= _MAX_BATCH_BYTES or len(batch) == _MAX_BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


def _to_file_entry(info: fs.FileInfo, root: str) -> dict:
    return {
        "name": info.path[len(root) + 1 :],
        "size": info.size,
        "modified_at": info.mtime_ns // 1000,
    }


def _list_top_level(uri: str) -> Iterator[pa.RecordBatch]:
    """List the top-level files and day folders.

    A folder's ``modified_at`` is null unless its mtime can reliably detect later changes. Object stores
    have no folder mtimes.
    """
    filesystem, root = fs.FileSystem.from_uri(uri)

    def to_entry(info: fs.FileInfo) -> dict:
        if info.is_file:
            return _to_file_entry(info, root)
        has_reliable_mtime = (
            filesystem.type_name in ("local", "hdfs")
            and info.mtime_ns < time.time_ns() - _MIN_FOLDER_AGE_NS
        )
        return {
            "name": f"{info.base_name}/",
            "size": 0,
            "modified_at": info.mtime_ns // 1000 if has_reliable_mtime else None,
        }

    file_infos = filesystem.get_file_info(fs.FileSelector(root))
    return _to_record_batches(
        (
            to_entry(x)
            for x in file_infos
            if x.is_file or re.fullmatch(_DATE_PATTERN, x.base_name)
        ),
        _ARROW_LISTING_SCHEMA,
    )


def _list_day_folders(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        yield batch
        day_paths = (
            f"{root}/{name[:-1]}"
            for name in batch["name"].to_pylist()
            if name.endswith("/")
        )
        file_infos = (
            info
            for path in day_paths
            for info in filesystem.get_file_info(
                fs.FileSelector(path, True, recursive=True)
            )
        )
        yield from _to_record_batches(
            (_to_file_entry(info, root) for info in file_infos if info.is_file),
            _ARROW_LISTING_SCHEMA,
        )


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        for name, payload in zip(batch["name"].to_pylist(), batch["payload"]):
            path = f"{root}/{name}"
            if filesystem.get_file_info(path).is_file:
                continue
            # Write to a temp file and rename it so readers never see a partial file. Loaders ignore this suffix.
            temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
            filesystem.create_dir(path.rpartition("/")[0])
            with filesystem.open_output_stream(temp_path) as out:
                out.write(payload.as_py() or b"")
            filesystem.move(temp_path, path)
        yield batch.select(["name"])


def _read_files(
    uri: str,
    schema: pa.Schema,
    code_page: str | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    return _to_record_batches(
        (
            block
            for entry in entries
            for block in _read_file(filesystem, root, entry, code_page)
        ),
        schema,
    )


def _read_file(
    filesystem: fs.FileSystem, root: str, entry: dict, code_page: str | None
) -> Iterator[dict]:
    try:
        source = filesystem.open_input_file(f"{root}/{entry['name']}")
    except (FileNotFoundError, PermissionError):
        return
    with source:
        needs_transcoding = (
            bool(code_page)
            and not _can_decode(source, "utf-8")
            and _can_decode(source, code_page)
        )
        decoder = (
            codecs.getincrementaldecoder(code_page)() if needs_transcoding else None
        )
        digest = hashlib.sha256()

        def read_chunk(size: int) -> bytes:
            data = source.read(size)
            digest.update(data)
            return decoder.decode(data).encode() if needs_transcoding else data

        split_blocks = csv_blocks if entry["file_format"] == "csv" else json_blocks
        for part, (records_before, payload) in enumerate(
            split_blocks(read_chunk, BLOCK_BYTES)
        ):
            block = {"part": part, "records_before": records_before, "payload": payload}
            yield {
                **entry,
                **block,
                "digest": digest.hexdigest(),
                "converted": needs_transcoding,
            }


def _can_decode(source: pa.NativeFile, encoding: str) -> bool:
    try:
        deque(
            codecs.iterdecode(iter(partial(source.read, BLOCK_BYTES), b""), encoding),
            maxlen=0,
        )
        return True
    except UnicodeDecodeError:
        return False
    finally:
        source.seek(0)
