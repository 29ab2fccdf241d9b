import base64
import gzip
import hashlib
import io
import random
import shutil
from datetime import UTC, datetime

import pytest

from gleanmill.llm.warc import read_warc, write_warc
from gleanmill.llm.warc_records import encode_record, read_records
from tests.llm.corpus import make_random_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def compute_payload_digest(html):
    return (
        "sha1:"
        + base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    )


def make_resource_record(block):
    return encode_record({"WARC-Type": "resource"}, block)


def corrupt_gzip_member(member, old, new):
    """Corrupt the contents of a gzip member while keeping its gzip checksum valid."""
    return gzip.compress(gzip.decompress(member).replace(old, new))


@pytest.mark.usefixtures("as_if_large")
def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path):
    html_by_id = {
        5: "<p>copy",
        3: "<p>copy",
        9: "<p>copy",
        1: None,
        2: "",
        -4: WARC_LIKE_PAYLOAD,
    }
    html_by_id[6] = make_random_text(900_000, 1)
    rows = [
        (page_id, f"http://a.example/{page_id}é", html)
        for page_id, html in html_by_id.items()
    ]
    output_dir = str(tmp_path / "with space")
    write_warc(
        make_pages_df(spark, rows),
        output_dir,
        captured_at=datetime(2024, 5, 6, tzinfo=UTC),
    )

    records = {row.page_id: row for row in read_warc(spark, output_dir).collect()}
    original_ids = {5: 3, 9: 3, 2: 1}
    assert len(records) == len(rows)
    for page_id, url, html in rows:
        record = records[page_id]
        payload = (html or "").encode()
        assert (record.url, record.date, record.fault) == (
            url,
            "2024-05-06T00:00:00Z",
            None,
        )
        assert (record.payload_bytes, record.payload_digest) == (
            len(payload),
            compute_payload_digest(html),
        )
        expected = (
            ("revisit", original_ids[page_id], None)
            if page_id in original_ids
            else ("response", None, payload)
        )
        assert (record.record_type, record.refers_to, record.payload) == expected
    assert records[9].refers_to_id == records[3].record_id


def test_duplicate_rows_get_unique_record_ids(spark, tmp_path):
    write_warc(
        make_pages_df(spark, [(1, "u", "a"), (2, "u", "a"), (None, "u", "a")] * 3),
        str(tmp_path),
    )
    records = read_warc(spark, str(tmp_path)).collect()
    page_id_by_record_id = {row.record_id: row.page_id for row in records}
    assert len(page_id_by_record_id) == 9
    assert [
        page_id_by_record_id[row.refers_to_id] for row in records if row.refers_to_id
    ] == [1] * 3


def test_handles_edge_case_rows_and_small_payloads(spark, tmp_path):
    rows = [(1, "a\r\nWARC-Type: x", "ab"), (2, None, "ab"), (None, "u", "abc")]
    rows += [(3, "u", "abc"), (4, "u", "abc"), (4, "u", "abc")]
    manifest_df = write_warc(
        make_pages_df(spark, rows), str(tmp_path), min_revisit_bytes=3, archive_bytes=1
    )
    assert collect_rows(manifest_df, "n_records") == [(1,)] * 6
    records_df = read_warc(spark, str(tmp_path))
    expected = [(1, None), (2, None), (None, None), (3, None), (4, 3), (4, 3)]
    assert_same_rows(records_df.select("page_id", "refers_to"), expected)
    assert collect_rows(records_df.filter("page_id = 1"), "url") == [
        ("a%0D%0AWARC-Type:%20x",)
    ]


def test_ignores_archives_from_failed_attempts(spark, tmp_path):
    write_warc(make_pages_df(spark, [(1, "u", "x")]), str(tmp_path))
    (archive,) = (tmp_path / "archives").glob("*.warc.gz")
    assert gzip.decompress(archive.read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    )
    shutil.copy(archive, archive.with_name("abandoned.warc.gz"))
    assert read_warc(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, []), str(tmp_path))


def test_empty_input_returns_no_records(spark, tmp_path):
    write_warc(make_pages_df(spark, []), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_reads_third_party_archives(spark, tmp_path):
    digest = hashlib.sha256(b"abc").hexdigest()
    header = f"WARC/1.0\r\nwarc-type:\r\n  resource\r\nWARC-Block-Digest: SHA-256:{digest}\r\n"
    first_member = gzip.compress(
        f"{header}content-length: 3\r\n\r\nabc\r\n\r\n".encode()
    )
    input_dir = tmp_path / "crawl 100%"
    input_dir.mkdir()
    (input_dir / "a.warc.gz").write_bytes(first_member + make_resource_record(b"d"))
    records = collect_rows(
        read_warc(spark, str(input_dir)), "offset", "record_type", "payload", "fault"
    )
    assert records == [
        (0, "resource", b"abc", None),
        (len(first_member), "resource", b"d", None),
    ]


# Each of these gzip members is intentionally corrupted.
@pytest.mark.parametrize(
    "damaged, fault",
    [
        (
            corrupt_gzip_member(make_resource_record(b"abc"), b"abc", b"abd"),
            "block digest",
        ),
        (
            encode_record({"WARC-Payload-Digest": compute_payload_digest("x")}, b"y"),
            "payload digest",
        ),
        (
            corrupt_gzip_member(
                make_resource_record(b"abc"), b"Length: 3", b"Length: 2"
            ),
            "Content-Length says",
        ),
        (
            corrupt_gzip_member(
                make_resource_record(b"abc"), b"Length: 3", b"Length: 9"
            ),
            "Content-Length says",
        ),
        (
            corrupt_gzip_member(make_resource_record(b"abc"), b"abc", b"a" * 5_000_000),
            "Content-Length says",
        ),
        (
            corrupt_gzip_member(
                make_resource_record(b"abc"), b"Length: 3", b"Length: x"
            ),
            "no valid Content-Length",
        ),
        (gzip.compress(b"plain text"), "WARC header"),
        (make_resource_record(b"abc")[:-8] + bytes(8), "incorrect data check"),
        (make_resource_record(random.Random(0).randbytes(90_000))[:50_000], ""),
        (b"junk \x1f\x8b\x08 between members", "header check"),
    ],
    ids=range(10),
)
def test_corrupt_record_is_reported_once_and_reading_continues(damaged, fault):
    before, corrupt, after = read_records(
        io.BytesIO(make_resource_record(b"1") + damaged + make_resource_record(b"2"))
    )
    assert (before.payload, before.fault, after.payload, after.fault) == (
        b"1",
        None,
        b"2",
        None,
    )
    assert corrupt.offset == len(make_resource_record(b"1")) and fault in corrupt.fault


def test_truncated_archive_is_reported():
    (record,) = read_records(io.BytesIO(make_resource_record(b"abc")[:-3]))
    assert record.fault == "the archive ends inside a record"
