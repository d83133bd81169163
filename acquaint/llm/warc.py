"""Write web pages to Zstandard-compressed WARC archives and read them into a DataFrame.

When Arrow can access the filesystem, tasks stream, write and rename the files directly. Otherwise
the files go through Spark's own readers and writers, each as a single value of at most 2 GB.
"""

import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from functools import partial
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from acquaint.arguments import require_positive
from acquaint.llm.expressions import sanitize_text
from acquaint.llm.skew import skew_join_groups
from acquaint.llm.stores import reachable, resolve_filesystem
from acquaint.llm.tasks import batch_by_size, prepare_workers, iter_text_chunks
from acquaint.llm.warc_format import (
    READ_CHUNK_BYTES,
    WarcError,
    compress_archive,
    format_header,
    format_record,
    read_records,
    build_skippable_frame,
)
from acquaint.plans.lineage import Workspace, observed, spool
from acquaint.settings import MEBIBYTE, get_partition_count
from acquaint.sources.files import resolve_hadoop_path

ArchiveBuilder = Callable[[Iterator[pa.RecordBatch]], Iterator[bytes]]

ARCHIVE_SUFFIX = ".warc.zst"
PAGE_URN_PREFIX = "urn:page:"
UNKNOWN_URL = "about:blank"

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)

# Estimated size of a record excluding its payload, used when batching records.
HEADER_BYTES = 512

# Spark's size limit for a single value, and therefore for any page that can be written.
MAX_RECORD_BYTES = (1 << 31) - 1


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 32 * MEBIBYTE,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row to a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id``
    is written as a response record and the others as revisit records that refer to it. Each archive
    holds about ``archive_bytes`` of uncompressed records, or a single larger record.
    ``captured_at`` defaults to the current time.

    A null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and characters
    that are invalid in a header are percent-encoded. A row with a null id is always a response.
    Duplicate rows produce duplicate records, empty input produces no archives, and other columns
    are ignored.
    """
    require_positive(archive_bytes=archive_bytes)
    prepare_workers(pages.sparkSession)
    rows = pages.select("page_id", sanitize_text("url"), sanitize_text("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    timestamp = (captured_at or datetime.now()).astimezone(timezone.utc)
    builder = partial(_build_archives, f"{timestamp:%Y-%m-%dT%H:%M:%SZ}", archive_bytes)
    with Workspace():
        duplicate_groups, metrics = observed(
            rows.where(F.octet_length("html") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.expr("max(page_id) AS original_id"), F.expr("count(*) AS members"))
            .where("members > 1"),
            spool,
            copies="coalesce(sum(members), 0)",
        )
        joined = skew_join_groups(rows, duplicate_groups, "digest", metrics["copies"])
        if location := reachable(pages.sparkSession, folder):
            _write_from_tasks(joined, builder, location)
        else:
            _write_with_text_writer(joined, builder, folder)


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    most_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path`` frame by frame, returning one row per record.

    The result has the ``RECORD_SCHEMA`` columns plus ``record_type``, ``url``, ``page_id`` and
    ``refers_to`` (the page a revisit points to). The last two are populated for archives from
    ``write_archives``. ``fields`` maps lowercase header names to values. Revisit records have a
    null ``payload`` but keep its length and SHA-1 digest.

    An invalid frame, header, length or digest, or a record larger than ``most_record_bytes``, fails
    the job and reports the file and offset. If ``strict`` is false, it produces a row with
    ``error`` set instead. An empty file or folder produces no rows.
    """
    prepare_workers(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(path)
    )
    read_partition = partial(_records, strict, most_record_bytes)
    columns = ["path"] if reachable(spark, path) else ["path", "content"]
    records = files.select(*columns).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )
    return records.withColumns(
        {
            "record_type": _get_field("warc-type"),
            "url": _get_field("warc-target-uri"),
            "page_id": _parse_page_id(_get_field("warc-record-id")),
            "refers_to": _parse_page_id(_get_field("warc-refers-to")),
        }
    )


def _get_field(name: str) -> Column:
    return F.try_element_at("fields", F.lit(name))


def _parse_page_id(record_id: Column) -> Column:
    return F.regexp_extract(record_id, f"^<{PAGE_URN_PREFIX}(.*)>$", 1).try_cast("long")


def _write_from_tasks(pages: DataFrame, builder: ArchiveBuilder, location: str) -> None:
    """Stage archives as hidden files, then commit those of successful task attempts by renaming.

    A failed or superseded attempt leaves only hidden files behind, which readers ignore.
    """
    filesystem, folder = resolve_filesystem(location)
    if filesystem.get_file_info(folder).type != FileType.NotFound:
        raise FileExistsError(f"{location} exists already")
    filesystem.create_dir(folder)

    def stage_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in builder(batches):
            name = f"part-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(
                f"{folder}/.{name}", compression=None
            ) as file:
                file.write(archive)
            yield pa.record_batch({"name": [name]})

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["name"].to_pylist():
                if (
                    filesystem.get_file_info(f"{folder}/{name}{ARCHIVE_SUFFIX}").type
                    == FileType.NotFound
                ):
                    filesystem.move(
                        f"{folder}/.{name}", f"{folder}/{name}{ARCHIVE_SUFFIX}"
                    )
            yield batch

    staged = spool(pages.mapInArrow(stage_files, "name string"))
    repartitioned = staged.repartition(get_partition_count(pages.sparkSession), "name")
    repartitioned.mapInArrow(commit_files, staged.schema).write.format("noop").mode(
        "append"
    ).save()
    filesystem.open_output_stream(f"{folder}/_SUCCESS").close()


def _write_with_text_writer(
    pages: DataFrame, builder: ArchiveBuilder, folder: str
) -> None:
    """Write archives with Spark's text writer, which passes bytes through unchanged.

    The newline that the writer appends becomes the content of a trailing skippable frame.
    """

    def to_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in builder(batches):
            yield pa.record_batch(
                {"archive": [archive + build_skippable_frame(b"\n")[:-1]]}
            )

    files = pages.mapInArrow(to_lines, "archive binary").select(
        F.col("archive").cast("string")
    )
    files.write.option("maxRecordsPerFile", 1).text(
        folder, compression="none", lineSep="\n"
    )
    _rename_archives(pages.sparkSession, folder)


def _build_archives(
    date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[bytes]:
    records = (
        _format_page_record(page, html.encode(), date)
        for batch in batches
        for row_slice, texts in iter_text_chunks(batch["html"])
        for page, html in zip(batch[row_slice].drop_columns("html").to_pylist(), texts)
    )
    for group in batch_by_size(
        ((record, len(record)) for record in records), archive_bytes
    ):
        yield compress_archive(group)


def _format_page_record(page: dict, payload: bytes, date: str) -> bytes:
    page_id = page["page_id"]
    original_id = page["original_id"]
    is_revisit = None not in (page_id, original_id) and page_id != original_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{PAGE_URN_PREFIX}{'unknown' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or UNKNOWN_URL, safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = format_header("HTTP/1.1 200 OK", http_fields)
    if not is_revisit:
        return format_record(fields, http_header + payload)
    fields["WARC-Profile"] = (
        "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    )
    fields["WARC-Refers-To"] = f"<{PAGE_URN_PREFIX}{original_id}>"
    return format_record(fields, http_header)


def _rename_archives(spark: SparkSession, folder: str) -> None:
    """Replace the ``.txt`` suffix of non-empty output files with ``ARCHIVE_SUFFIX``."""
    filesystem, path = resolve_hadoop_path(spark, folder)
    for file in filesystem.listStatus(path):
        name = file.getPath().getName()
        if name.endswith(".txt") and file.getLen():
            _, target = resolve_hadoop_path(
                spark, f"{folder}/{name.removesuffix('.txt')}{ARCHIVE_SUFFIX}"
            )
            if not filesystem.rename(file.getPath(), target):
                raise OSError(f"could not rename {name} in {folder}")


def _records(
    strict: bool, most_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows_with_size() -> Iterator[tuple[dict, int]]:
        for name, archive in _open_archives(batches):
            for offset, record in read_records(archive, most_bytes):
                location = {"archive": name, "offset": offset}
                if not isinstance(record, WarcError):
                    yield location | record._asdict(), HEADER_BYTES + len(
                        record.payload or b""
                    )
                elif strict:
                    raise WarcError(f"{name} at byte {offset}: {record}")
                else:
                    yield location | {"error": str(record)}, HEADER_BYTES

    for group in batch_by_size(iter_rows_with_size()):
        yield pa.RecordBatch.from_pylist(group, RECORD_SCHEMA)


def _open_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, BinaryIO]]:
    """Yield ``(path, stream)`` per file, from ``content`` if present, else from the filesystem."""
    for batch in batches:
        for row_index, name in enumerate(batch["path"].to_pylist()):
            if "content" in batch.schema.names:
                yield name, pa.BufferReader(batch["content"][row_index].as_buffer())
                continue
            filesystem, path = resolve_filesystem(name)
            with filesystem.open_input_stream(
                path, compression=None, buffer_size=READ_CHUNK_BYTES
            ) as file:
                yield name, file
