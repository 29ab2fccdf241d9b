"""Read and write web pages as WARC archives.

Tasks stream the archives through Arrow's file systems (local, HDFS, S3, GCS and Azure), so an
archive may be larger than memory. The folder must be accessible from every executor.
"""

import io
import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.filesystem import Location, ManagedDirectory
from gleanmill.functions.columns import quoted
from gleanmill.llm.salting import HotKeys
from gleanmill.llm.tasks import CHUNK_BYTES, Batches, map_batches, chunk_by_rows
from gleanmill.llm.warc_records import (
    Record,
    get_content_length,
    encode_record,
    compute_labelled_digest,
    read_records,
)
from gleanmill.operators.joins import join_groups
from gleanmill.operators.union import union_by_name
from gleanmill.scratch import materialize, release

_MANIFEST_DIR = "manifest"
_ARCHIVES_DIR = "archives"
_ID_PREFIX = "urn:gleanmill:page:"
# The profile that the WARC standard prescribes for revisits of an unchanged payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Approximate in-memory size of a record's metadata.
_ROW_OVERHEAD_BYTES = 1024
_RECORD_SCHEMA = """
    archive string, offset long, record_type string, record_id string, refers_to_id string,
    url string, date string, payload_bytes long, payload_digest string, fault string,
    payload binary"""


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1_000_000_000,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one WARC record per row to a new ``folder`` and return the archive manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest
    integer id becomes a response record and the others become revisit records that refer to it. A
    null page is written as an empty payload, and a null URL defaults to the record id. A row with a
    null id is always a response, and each duplicate row is written with its own record id. Empty
    input produces no archives.

    Each task attempt writes uniquely named archives, and the manifest lists only those from
    attempts that Spark committed, so task failures and retries never drop or duplicate records.
    Other columns are ignored regardless of their names.
    """
    spark = pages.sparkSession
    rows = pages.select(
        quoted(id_col).cast("long").alias("id"),
        F.make_valid_utf8(quoted(url_col)).alias("url"),
        F.coalesce(quoted(html_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    rows = _number_duplicates(rows)

    eligible = materialize(
        rows.filter(F.length("payload") >= min_revisit_bytes)["id", "digest"]
    )
    originals = materialize(
        eligible.groupBy("digest")
        .agg(F.min("id").alias("original"), F.max("id").alias("last"))
        .filter("original < last")
    )
    revisits = (
        HotKeys(eligible, "digest").join(eligible, originals).filter("id > original")
    )
    # Include the id in the join key to avoid skew from duplicate payloads.
    join_key = F.struct("id", "digest").alias("key")
    records = rows.select(join_key, "copy", "url", "payload").join(
        revisits.select(join_key, "original").dropDuplicates(["key"]), "key", "left"
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    archives_uri = ManagedDirectory(spark, f"{folder}/{_ARCHIVES_DIR}").uri()
    manifest = map_batches(
        records.select("key.id", "copy", "url", "payload", "original"),
        partial(_write_archives, archives_uri, archive_bytes, date),
        "name string, n_records long, n_bytes long",
    )
    manifest.write.parquet(f"{folder}/{_MANIFEST_DIR}")
    release(eligible, originals)
    return spark.read.parquet(f"{folder}/{_MANIFEST_DIR}")


def read_warc(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read ``write_warc`` output, or else a folder of ``*.warc.gz`` files, as one row per record.

    Each archive is read sequentially by a single task. Lengths and digests are verified, and
    ``fault`` describes the error for an invalid record or corrupt byte range. ``payload_bytes`` and
    ``payload_digest`` describe the full payload, even for a revisit, whose own ``payload`` is
    null. ``page_id`` and ``refers_to`` are the ids passed to ``write_warc``. A folder with no
    archives produces an empty result.
    """
    if Location(spark, f"{folder}/{_ARCHIVES_DIR}").exists():
        prefix = Location(spark, f"{folder}/{_ARCHIVES_DIR}").uri() + "/"
        manifest = spark.read.parquet(f"{folder}/{_MANIFEST_DIR}")
        paths = manifest.select(F.concat(F.lit(prefix), "name").alias("path"))
    else:
        files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc.gz")
        paths = files.select(F.col("_metadata.file_path").alias("path"))
    paths = paths.repartitionByRange(max(paths.count(), 1), "path")
    records = map_batches(paths, partial(_read_archives, with_payloads), _RECORD_SCHEMA)
    records = records.withColumns(
        {"page_id": _extract_id("record_id"), "refers_to": _extract_id("refers_to_id")}
    )
    return records if with_payloads else records.drop("payload")


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Add a ``copy`` number to all but one of the rows with the same id and payload."""
    duplicate_ids = df.groupBy("id").count().filter("count > 1").drop("count")
    if duplicate_ids.isEmpty():
        return df.withColumn("copy", F.lit(None).cast("long"))
    candidates = join_groups(df, duplicate_ids, ["id"], "semi")
    numbered = materialize(
        candidates.withColumn("copy", F.monotonically_increasing_id())
    )
    first_copies = (
        numbered.groupBy("id", "digest")
        .agg(F.min("copy").alias("first"))
        .select("first")
    )
    marked = numbered.join(first_copies, F.col("copy") == F.col("first"), "left")
    copies = marked.withColumn("copy", F.nullif("copy", "first")).drop("first")
    return union_by_name([join_groups(df, duplicate_ids, ["id"], "anti"), copies])


def _extract_id(record_id_col: str) -> Column:
    return F.regexp_extract(record_id_col, f"^<{_ID_PREFIX}(-?[0-9]+):", 1).try_cast(
        "long"
    )


def _open_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _encode_page_record(date: str, page: dict) -> bytes:
    payload = page["payload"]
    digest = compute_labelled_digest(page["payload"])
    record_id = f"{_ID_PREFIX}{'' if page['id'] is None else page['id']}:{digest}"
    if page["copy"] is not None:
        record_id += f":{page['copy']}"
    url = record_id if page["url"] is None else page["url"]
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url
        ),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if page["original"] is None:
        return encode_record(headers, http_head + payload)
    headers["WARC-Type"] = "revisit"
    headers["WARC-Profile"] = _REVISIT_PROFILE
    headers["WARC-Refers-To"] = f"<{_ID_PREFIX}{page['original']}:{digest}>"
    return encode_record(headers, http_head)


def _write_archives(
    uri: str, archive_bytes: int, date: str, batches: Batches
) -> Iterator[list]:
    fs, folder = _open_filesystem(uri)
    pages = (
        page for chunk in chunk_by_rows(batches, 256) for page in chunk.to_pylist()
    )
    for first_page in pages:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        n_bytes = 0
        with fs.open_output_stream(
            f"{folder}/{filename}", None, CHUNK_BYTES
        ) as archive:
            for page in itertools.chain([first_page], pages):
                n_bytes += archive.write(_encode_page_record(date, page))
                n_records += 1
                if n_bytes >= archive_bytes:
                    break
        yield [[filename], [n_records], [n_bytes]]


def _get_record_metadata(record: Record) -> list:
    get_header = record.headers.get
    if record.payload is None:
        length = get_content_length(record.http_headers)
        digest = get_header("warc-payload-digest")
    else:
        length = len(record.payload)
        digest = compute_labelled_digest(record.payload)
    header_names = (
        "warc-type",
        "warc-record-id",
        "warc-refers-to",
        "warc-target-uri",
        "warc-date",
    )
    return [record.offset, *map(get_header, header_names), length, digest, record.fault]


def _read_archives(with_payloads: bool, batches: Batches) -> Iterator[Iterator[tuple]]:
    for uri in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, path = _open_filesystem(uri)
        rows, n_bytes = [], 0
        with io.BufferedReader(fs.open_input_file(path), CHUNK_BYTES) as archive:
            for record in read_records(archive):
                payload = record.payload if with_payloads else None
                rows.append([uri, *_get_record_metadata(record), payload])
                n_bytes += _ROW_OVERHEAD_BYTES + len(payload or b"")
                if n_bytes >= CHUNK_BYTES:
                    yield zip(*rows)
                    rows, n_bytes = [], 0
        if rows:
            yield zip(*rows)
