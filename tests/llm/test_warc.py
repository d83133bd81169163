"""Tests for WARC write/read round trips and handling of corrupt archives."""

import base64
import hashlib
import io
import tracemalloc

import pyarrow as pa
import pytest
import zstandard

from acquaint.llm import warc, warc_format
from acquaint.llm.warc import read_archives, write_archives
from tests.frames import frame, rows
from tests.llm.corpora import get_physical_plan, generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"

# A record as a third-party tool might write it; the tests below corrupt it deliberately.
DIGEST = base64.b32encode(hashlib.sha1(b"hello").digest())
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nX-Note: folded\r\n line\r\n"
    b"WARC-Date: 2020-01-02T03:04:05Z\r\nWARC-Block-Digest: sha1:" + DIGEST + b"\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def outcomes(archive: bytes, max_record_bytes: int = 1_000) -> list[bytes | str]:
    return [
        str(record) if isinstance(record, Exception) else record.payload
        for _, record in warc_format.read_records(io.BytesIO(archive), max_record_bytes)
    ]


def test_large_duplicate_payloads_become_revisit_records_referring_to_max_id(
    cluster, tmp_path
):
    large, small = "é" * 500, "x" * 999
    pages = [(n, "u", large) for n in range(200)] + [
        (200, "u", small),
        (201, "u", small),
    ]
    write_archives(frame(cluster, PAGES_SCHEMA, pages), f"{tmp_path}/out")
    columns = "page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"
    large, small = (hashlib.sha1(html.encode()).hexdigest() for html in (large, small))
    assert rows(read_archives(cluster, f"{tmp_path}/out"), *columns) == [
        *((n, "revisit", 199, 1_000, large) for n in range(199)),
        (199, "response", None, 1_000, large),
        *((n, "response", None, 999, small) for n in (200, 201)),
    ]


def test_handles_nulls_duplicates_and_unsafe_url_characters(spark, tmp_path):
    pages = [(1, None, None), (1, None, None), (None, "a\r\nb: é", "")]
    write_archives(
        with_conflicting_columns(frame(spark, PAGES_SCHEMA, pages)), f"{tmp_path}/out"
    )
    assert rows(
        read_archives(spark, f"{tmp_path}/out"), "url", "page_id", "payload_bytes"
    ) == [
        ("a%0D%0Ab:%20%C3%A9", None, 0),
        *[("about:blank", 1, 0)] * 2,
    ]


def test_round_trip_on_storage_accessible_only_through_spark(
    spark, tmp_path, monkeypatch
):
    pages = [(n, "u", generate_text(n, 50)) for n in range(40)]
    output_dir = f"{tmp_path}/with space"
    with monkeypatch.context() as patch:
        patch.setattr(warc, "reachable", lambda spark, location: None)
        write_archives(frame(spark, PAGES_SCHEMA, pages), output_dir)
        fallback_df = read_archives(spark, output_dir)
    for records_df in (fallback_df, read_archives(spark, output_dir)):
        assert rows(records_df.selectExpr("page_id", "url", "string(payload)")) == pages
    with pytest.raises(FileExistsError):
        write_archives(frame(spark, PAGES_SCHEMA, pages), output_dir)


def test_streams_archive_larger_than_2gb_with_bounded_memory(spark, tmp_path):
    path = tmp_path / "sparse.warc.zst"
    padding_bytes = 1 << 20
    with path.open("wb") as file:
        for _ in range(2_100):
            file.write(
                warc_format.SKIPPABLE_HEADER.pack(
                    warc_format.SKIPPABLE_MAGICS[0], padding_bytes
                )
            )
            file.seek(padding_bytes, io.SEEK_CUR)
            file.write(zstandard.compress(RECORD))
    assert "content" not in get_physical_plan(read_archives(spark, str(tmp_path)))
    tracemalloc.start()
    path_batches = [pa.record_batch({"path": [f"file:{path}"]})]
    *_, last_batch = warc._records(True, warc.MAX_RECORD_BYTES, iter(path_batches))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert last_batch["offset"][-1].as_py() > 2**31 and peak_bytes < 64 * padding_bytes


def test_empty_input_returns_no_records(spark, tmp_path):
    write_archives(frame(spark, PAGES_SCHEMA, []), f"{tmp_path}/out")
    assert read_archives(spark, f"{tmp_path}/out").count() == 0


def test_reads_uncompressed_dictionary_and_frames_without_content_size():
    dictionary = zstandard.train_dictionary(
        1_000, [RECORD + b"%d" % n for n in range(200)]
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    frames = [
        compressor.compress(RECORD),
        warc_format.build_skippable_frame(b"note"),
    ] * 2
    dictionary_frame = warc_format.build_skippable_frame(
        dictionary.as_bytes(), warc_format.DICTIONARY_MAGIC
    )
    assert outcomes(b"".join([dictionary_frame, *frames])) == [b"hello"] * 2
    assert "does not decode" in outcomes(frames[0])[0]


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.0", b"WARC/9.9", "version"),
        (b"warc-type: resource\r\n", b"", "lacks warc-type"),
        (b"X-Note:", b"X Note", "malformed header"),
        (b"2020-01-02T", b"yesterday ", "WARC-Date"),
        (b"Length: 5", b"Length: 6", "Content-Length"),
        (b"Length: 5", b"Length: five", "Content-Length"),
        (b"hello\r\n\r\n", b"hello", "Content-Length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "Content-Length"),
        (b"hello", b"jello", "digest"),
        (b"folded", b"x" * 2_000, "more than 1000 bytes"),
    ],
    ids=range(10),
)
def test_reports_corrupt_record_and_continues_reading(old, new, complaint):
    error, payload = outcomes(
        zstandard.compress(RECORD.replace(old, new)) + zstandard.compress(RECORD)
    )
    assert complaint in error and payload == b"hello"


def test_truncated_archive_preserves_complete_records():
    archive = warc_format.compress_archive([RECORD])
    for length in range(1, len(archive)):
        payload, error = outcomes(archive + archive[:length])
        assert payload == b"hello" and "unreadable" in error


def test_corrupt_archive_fails_job_only_in_strict_mode(spark, tmp_path):
    valid_frame = zstandard.compress(RECORD)
    (tmp_path / "a.warc.zst").write_bytes(valid_frame + b"garbage")
    permissive_df = read_archives(spark, str(tmp_path), strict=False)
    assert rows(permissive_df.selectExpr("offset", "error IS NULL")) == [
        (0, True),
        (len(valid_frame), False),
    ]
    with pytest.raises(Exception, match=f"a.warc.zst at byte {len(valid_frame)}"):
        read_archives(spark, str(tmp_path)).collect()
