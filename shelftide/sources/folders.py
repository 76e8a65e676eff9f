"""Read folders of raw files as DataFrames with the same columns as the corresponding input tables.

Spark's file sources skip empty files and names that start with '_' or '.', which an audit needs to include, and
a single corrupt gzip file would fail the job. Folders are therefore listed and read through Arrow, which supports
mounted paths and s3://, gs:// and hdfs:// URIs. A file is opened only if a query uses its content.

Archived pages are stored either directly in the archive folder or in subfolders named by date. The subfolders
allow listing days in parallel, or listing only a single day.
"""

import gzip
import os
import re
import sys
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import cache, partial
from itertools import islice
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    count,
    expr,
    lit,
    regexp_replace,
    replace,
    zeroifnull,
)

from shelftide.operators.csv_files import parse_text_records
from shelftide.session import checkpoint
from shelftide.sources.filesystem import FileSystem

# Pickle this module by value: it runs on Spark workers, which may not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILES_PER_TASK = 500

_TASK_BYTES = 32 << 20
_NAME_BATCH_SIZE = 10_000
_FILE_LISTING_SCHEMA = "uri string, inside string, size bigint, modified bigint"
_MODIFIED_AT_SQL = "CAST(timestamp_micros(modified) AS timestamp_ntz)"

_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Rules for encoding a page name as a path. Names over the file name length limit are split across subfolders.
_ESCAPES = {"%": "%25", "/": "%2F", "\0": "%00"}
_CONTINUATION_MARKER = "%/%"
_MAX_NAME_BYTES = 250


def read_page_archive(
    spark: SparkSession,
    folder: str,
    day: date | None = None,
    known: DataFrame | None = None,
) -> DataFrame:
    """Read the archive in `folder` with the `payload_files` schema, optionally filtered to one day.

    Files that aren't valid gzipped text, such as empty or truncated ones, have a null body. Files that match `known`
    on `file_name` and `landed_at` are skipped without being opened.
    """
    uri = FileSystem(spark, folder).uri(folder)
    prefix = str(day or "")
    file_name = replace(
        regexp_replace("inside", f"^{_DATE_PATTERN}/", ""), lit(_CONTINUATION_MARKER)
    )
    for character, escaped in reversed(_ESCAPES.items()):
        file_name = replace(file_name, lit(escaped), lit(character))
    listing = _list_folders(spark, [uri], f"{_DATE_PATTERN}|.*%", prefix)
    listing = listing.withColumns(
        {"file_name": file_name, "landed_at": expr(_MODIFIED_AT_SQL)}
    )
    if day:
        listing = listing.filter(col("file_name").startswith(f"{day}-"))
    if known is not None:
        listing = listing.join(known, ["file_name", "landed_at"], "left_anti")
    return _repartition_file_listing(listing).select(
        "file_name",
        _read_file_contents(_decompress_page).cast("string").alias("body"),
        "landed_at",
    )


def write_page_archive(pages: DataFrame, folder: str) -> None:
    """Write each `body` as a gzip file to the archive in `folder`, overwriting any page with the same `file_name`.

    File names must be unique. Each page is written to a temporary file and renamed once complete. A null body
    produces an empty file.
    """
    write_batches = partial(
        _write_pages, uri=FileSystem(pages.sparkSession, folder).uri(folder)
    )
    contents = pages.select("file_name", col("body").cast("binary"))
    contents.mapInArrow(write_batches, "file_name string").write.format("noop").mode(
        "append"
    ).save()


def read_data_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Recursively read all files in the given data folders with the `snapshot_files` schema.

    Each `path` is prefixed with its folder's name, or with the folder's percent-encoded URI if any names collide.
    """
    uris = list(
        dict.fromkeys(FileSystem(spark, folder).uri(folder) for folder in folders)
    )
    names = [unquote(uri).rsplit("/", 1)[-1] for uri in uris]
    labels = (
        names
        if len(set(names)) == len(names)
        else [quote(uri, safe="") for uri in uris]
    )
    labels_df = spark.createDataFrame(
        pa.table({"label": labels, "uri": uris}), "label string, uri string"
    )
    return _load_listed_files(
        _repartition_file_listing(_list_folders(spark, uris)).join(labels_df, "uri"),
        concat_ws("/", "label", "inside"),
    )


def read_data_folders_under(spark: SparkSession, root: str) -> DataFrame:
    """Read every data folder in `root`, like `read_data_folders`. Scales to any number of folders."""
    listing = _repartition_file_listing(
        _list_folders(spark, [FileSystem(spark, root).uri(root)])
    )
    return _load_listed_files(
        listing.filter(col("inside").contains("/")), col("inside")
    )


def _load_listed_files(listing: DataFrame, path: Column) -> DataFrame:
    content = _read_file_contents(bytes).alias("content")
    return listing.select(
        path.alias("path"), content, expr(f"{_MODIFIED_AT_SQL} AS modified_at")
    )


def _write_pages(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    create_dir = cache(filesystem.create_dir)
    create_dir(f"{root}/_unfinished")
    for batch in batches:
        for name, body in zip(*batch.to_pydict().values()):
            path = _page_path(name)
            date_match = re.match(_DATE_PATTERN, name)
            if date_match and not filesystem.get_file_info(f"{root}/{path}").is_file:
                path = f"{date_match[0]}/{path}"
            temp_path = f"{root}/_unfinished/{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path, compression=None) as file:
                file.write(
                    b""
                    if body is None
                    else gzip.compress(body, compresslevel=3, mtime=0)
                )
            create_dir(f"{root}/{path}".rpartition("/")[0])
            filesystem.move(temp_path, f"{root}/{path}")
        yield batch.select(["file_name"])


def _page_path(name: str) -> str:
    """Encode a page name as a relative path that cannot escape the archive folder."""
    path = name.translate(str.maketrans(_ESCAPES))
    if path in ("", ".", "..", "_unfinished"):
        return _CONTINUATION_MARKER + path
    if len(path.encode()) > _MAX_NAME_BYTES:
        return _CONTINUATION_MARKER.join(
            re.findall(f"(?s).{{1,{_MAX_NAME_BYTES // 4}}}", path)
        )
    return path


def _decompress_page(content: bytes) -> bytes | None:
    try:
        return gzip.decompress(content).decode("utf-8").encode() if content else None
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None


def _read_file_contents(convert: Callable[[bytes], bytes | None]) -> Column:
    """Return a column that reads each listed file and applies `convert` to its bytes."""

    def read_files(uris: pa.Array, relative_paths: pa.Array) -> pa.Array:
        get_filesystem = cache(fs.FileSystem.from_uri)
        contents = []
        for uri, relative_path in zip(uris.to_pylist(), relative_paths.to_pylist()):
            filesystem, root = get_filesystem(uri)
            with filesystem.open_input_file(f"{root}/{relative_path}") as file:
                contents.append(convert(file.read()))
        return pa.array(contents, pa.binary())

    # Spark doesn't duplicate a non-deterministic UDF call into a filter, so each file is read once per query.
    return arrow_udf(read_files, "binary").asNondeterministic()("uri", "inside")


def _list_top_level_entries(uri: str, prefix: str) -> Iterator[tuple]:
    """Yield a `_FILE_LISTING_SCHEMA` row for each top-level entry whose name starts with `prefix`.

    Rows with a null size are resolved later by `_look_up`. Mounted folders are scanned lazily, without fetching
    file metadata.
    """
    filesystem, root = fs.FileSystem.from_uri(uri)
    if filesystem.type_name == "local":
        with os.scandir(root) as entries:
            yield from (
                (uri, entry.name, None, None)
                for entry in entries
                if entry.name.startswith(prefix)
            )
    else:
        entries = filesystem.get_file_info(fs.FileSelector(root))
        yield from (
            _to_listing_row(uri, root, entry)
            for entry in entries
            if entry.base_name.startswith(prefix)
        )


def _to_listing_row(uri: str, root: str, entry: fs.FileInfo) -> tuple:
    metadata = (entry.size, entry.mtime_ns // 1000) if entry.is_file else (None, None)
    return uri, entry.path.removeprefix(f"{root}/"), *metadata


def _look_up(
    batches: Iterator[pa.RecordBatch], subfolders: str, prefix: str
) -> Iterator[pa.RecordBatch]:
    """Resolve the `_FILE_LISTING_SCHEMA` rows that have a null size.

    Root folders expand to their top-level entries, files get their metadata, and matching subfolders are listed
    recursively.
    """
    get_filesystem = cache(fs.FileSystem.from_uri)

    def resolve_entry(uri: str, relative_path: str | None) -> Iterator[tuple]:
        if relative_path is None:
            return _list_top_level_entries(uri, prefix)
        filesystem, root = get_filesystem(uri)
        file_infos = [filesystem.get_file_info(f"{root}/{relative_path}")]
        if file_infos[0].type == fs.FileType.Directory and re.fullmatch(
            subfolders, relative_path, re.DOTALL
        ):
            file_infos = filesystem.get_file_info(
                fs.FileSelector(file_infos[0].path, recursive=True)
            )
        return (
            _to_listing_row(uri, root, entry) for entry in file_infos if entry.is_file
        )

    for batch in batches:
        yield batch.drop_null()
        unresolved = batch.filter(batch["size"].is_null()).to_pylist()
        rows = (
            row
            for entry in unresolved
            for row in resolve_entry(entry["uri"], entry["inside"])
        )
        while chunk := list(islice(rows, _NAME_BATCH_SIZE)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=batch.schema)


def _list_folders(
    spark: SparkSession, uris: list[str], subfolders: str = ".*", prefix: str = ""
) -> DataFrame:
    """List the files in `uris` and in any subfolders that match the `subfolders` regex.

    Only top-level entries that start with `prefix` are included. One task per folder lists those entries, which are
    then repartitioned to fetch file metadata and list subfolders in parallel.
    """
    resolve_entries = partial(_look_up, subfolders=subfolders, prefix=prefix)
    folders = spark.createDataFrame(pa.table({"uri": pa.array(uris, pa.string())}))
    unresolved = folders.selectExpr(
        "uri",
        "string(NULL) AS inside",
        "bigint(NULL) AS size",
        "bigint(NULL) AS modified",
    )
    entries = unresolved.mapInArrow(resolve_entries, _FILE_LISTING_SCHEMA).repartition(
        spark.sparkContext.defaultParallelism, "uri", "inside"
    )
    return entries.mapInArrow(resolve_entries, _FILE_LISTING_SCHEMA)


def _repartition_file_listing(listing: DataFrame) -> DataFrame:
    """Checkpoint a file listing and repartition it based on core count, file count and total size."""
    listing, cores = (
        checkpoint(listing),
        listing.sparkSession.sparkContext.defaultParallelism,
    )
    file_count, total_bytes = listing.agg(count("*"), zeroifnull(F.sum("size"))).first()
    return listing.repartition(
        max(
            min(cores, file_count),
            1,
            file_count // FILES_PER_TASK,
            total_bytes // _TASK_BYTES,
        ),
        "uri",
        "inside",
    )


def read_targets_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a hand-edited CSV with the columns of the `targets` table. Row order determines priority."""
    columns = [
        "platform",
        "category",
        "subcategory",
        "slug",
        "query",
        "pages",
        "enabled",
        "notes",
    ]
    return _read_ordered_csv(spark, path, "priority", columns)


def read_aliases_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a hand-edited CSV with the columns of the `brand_aliases` table."""
    return _read_ordered_csv(
        spark, path, "alias_order", ["alias", "canonical", "is_mine", "notes"]
    )


def _read_ordered_csv(
    spark: SparkSession, path: str, order_column: str, columns: list[str]
) -> DataFrame:
    file_df = spark.read.format("binaryFile").load(path)
    return (
        parse_text_records(file_df, columns)
        .dropna()
        .select(col("record_no").alias(order_column), *columns)
    )


def build_platform_allowlist(
    spark: SparkSession, platforms: Sequence[str]
) -> DataFrame:
    """Build a DataFrame of platform names with the `dashboard_platforms` schema."""
    return spark.createDataFrame(
        pa.table({"platform": pa.array(platforms, pa.string())})
    )
