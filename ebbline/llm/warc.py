"""Read and write WARC archives, and replace duplicate payloads with revisit records.

Deduplication shuffles only headers. They are grouped by payload digest, the results are routed to
the task that rewrites each archive, and payloads are streamed from the source file to the target.

Payloads are compared by SHA-1 digest. Records are identified by archive and position, so duplicate
rows and null or duplicate page IDs need no special handling. Empty input produces a directory with
no archives, which reads back as zero rows. Corrupt archives raise an error and are never skipped.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from ebbline.llm import blobs
from ebbline.llm.arrays import MAX_SLICE_BYTES, iter_slices
from ebbline.llm.corpus import repartition_by_group
from ebbline.llm.warc_records import Record, parse_records, sha1_base32
from ebbline.operators.joins import join_lookup
from ebbline.session import materialize
from ebbline.sources import files

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = pa.schema(
    {
        "archive_no": pa.int32(),
        "position": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_id": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
_ID_FIELDS = (
    "warc-record-id",
    "warc-concurrent-to",
    "warc-warcinfo-id",
    "warc-segment-origin-id",
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_HEADER_BYTES = 512


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime | None = None, level: int = 1
) -> int:
    """Write one response record per row to a new directory, with one ``.warc.gz`` file per task.

    The payload is the full ``html`` as UTF-8, or empty if null. A non-null ``page_id`` is written
    to the ``Page-ID`` field. Whitespace and control characters in ``url`` are percent-encoded, and
    a null or empty URL becomes ``about:blank``. Other columns are ignored.

    Args:
        captured_at: Capture timestamp for all records. Defaults to the current time.
        level: The gzip compression level.

    Returns:
        The number of records written.
    """
    root = _prepare_output_dir(pages.sparkSession, folder)
    run_id = uuid.uuid4()
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive_no = TaskContext.get().partitionId()
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["payload"])
        )
        records = (
            _build_response_record(
                page, _record_id(run_id, f"{archive_no}/{position}"), date
            )
            for position, page in enumerate(_iter_rows(chunks))
        )
        yield _write_archive(root, archive_no, records, level)

    payload = col("html").cast("binary").alias("payload")
    return _sum_record_counts(
        pages.select("page_id", "url", payload).mapInArrow(
            write_partition, "n_records long"
        )
    )


def read_records(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """Read the records from all ``.warc`` and ``.warc.gz`` files in a directory.

    Returns:
        ``archive_no`` and ``position``; ``record_id``, ``record_type``, ``page_id``, ``url``,
        ``date`` and ``refers_to_id`` from the header; ``payload_digest``, which is computed for
        responses and read from the header otherwise; and, for responses, ``payload_bytes`` plus
        ``payload`` if ``payloads`` is true.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in _iter_rows(batches):
            for position, record in enumerate(_read_archive(archive["location"])):
                rows.append(
                    archive | {"position": position} | _record_to_row(record, payloads)
                )
                buffered_bytes += _HEADER_BYTES + len(record.block) * payloads
                if buffered_bytes >= MAX_SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    archives, n_archives = _list_archives(spark, folder)
    return repartition_by_group(archives, "archive_no", n_archives).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def find_revisits(headers: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Return the ``archive_no``, ``position`` and ``original`` of each duplicate record.

    Among responses that share a payload of at least ``min_payload_bytes``, the original is the one
    with the largest ``page_id``. Nulls rank lowest, and ties go to the last in archive order. All
    other responses and existing revisits with that digest refer to the original.
    """
    captures = materialize(headers.where("record_type IN ('response', 'revisit')"))
    sort_key = struct("page_id", "archive_no", "position", "record_id", "url", "date")
    candidate = when(col("payload_bytes") >= min_payload_bytes, sort_key)
    originals = (
        captures.groupBy("payload_digest")
        .agg(F.max(candidate).alias("original"), count("*").alias("copies"))
        .where("copies > 1 AND original IS NOT NULL")
    )
    return (
        join_lookup(captures, originals, ["payload_digest"], width=4)
        .where("archive_no != original.archive_no OR position != original.position")
        .select("archive_no", "position", "original")
    )


def deduplicate_archives(
    spark: SparkSession,
    source: str,
    target: str,
    min_payload_bytes: int = 0,
    level: int = 6,
) -> int:
    """Copy archives to a new directory, replacing duplicate payloads with revisit records.

    Record order is preserved. Each record gets a new ID, references between records are updated to
    match, and lengths and digests are recomputed. See ``find_revisits`` for which response keeps
    the payload.

    Returns:
        The number of records written.
    """
    root = _prepare_output_dir(spark, target)
    run_id = uuid.uuid4()

    def rewrite_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for archive_no, rows in groupby(_iter_rows(batches), itemgetter("archive_no")):
            records = _read_archive(next(rows)["location"])
            yield _write_archive(
                root, archive_no, _rewrite_records(records, rows, run_id), level
            )

    archives, n_archives = _list_archives(spark, source)
    revisits = find_revisits(read_records(spark, source), min_payload_bytes)
    # Each archive's listing row has a null position, so it sorts before that archive's revisits.
    partitioned = repartition_by_group(
        archives.unionByName(revisits, allowMissingColumns=True),
        "archive_no",
        n_archives,
    )
    ordered = partitioned.sortWithinPartitions("archive_no", "position")
    return _sum_record_counts(ordered.mapInArrow(rewrite_partition, "n_records long"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the responses and revisits from ``read_records`` with payload columns resolved.

    Each revisit gets ``payload_bytes`` and ``payload`` from the response it references, plus that
    response's page ID as ``refers_to``. All three are null if the response is missing.
    """
    records = materialize(records)
    responses = records.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to_id", "page_id AS refers_to", "payload_bytes", "payload"
    )
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload")
    # Both sides read directly from a shuffle, so AQE can split partitions skewed by a hot key.
    resolved = revisits.join(originals.hint("merge"), "refers_to_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _list_archives(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    if not files.exists(spark, folder):
        raise FileNotFoundError(folder)
    root = files.qualify_path(spark, folder)
    names = files.list_names(spark, folder)
    paths = [f"{root}/{name}" for name in names if name.endswith((".warc", ".warc.gz"))]
    archive_numbers = pa.array(range(len(paths)), pa.int32())
    locations = pa.array(paths, pa.string())
    listing = pa.table({"archive_no": archive_numbers, "location": locations})
    return spark.createDataFrame(listing), len(paths)


def _prepare_output_dir(spark: SparkSession, folder: str) -> str:
    files.require_unused_paths(spark, folder)
    files.make_folder(spark, folder)
    return files.qualify_path(spark, folder)


def _sum_record_counts(record_counts: DataFrame) -> int:
    return record_counts.agg(F.sum("n_records")).first()[0] or 0


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _read_archive(location: str) -> Iterator[Record]:
    with blobs.open_stream(location) as stream:
        yield from parse_records(stream, location)


def _write_archive(
    root: str, archive_no: int, records: Iterator[Record], level: int
) -> pa.RecordBatch:
    n_records, first_record = 0, next(records, None)
    if first_record:
        with blobs.create(f"{root}/archive-{archive_no:08d}.warc.gz") as file:
            for n_records, record in enumerate(chain([first_record], records), start=1):
                file.write(record.to_gzip_member(level))
    return pa.record_batch({"n_records": [n_records]})


def _record_id(run_id: uuid.UUID, name: str) -> str:
    """Return a record ID that is unique to the run and stable across task retries."""
    return f"<{uuid.uuid5(run_id, name).urn}>"


def _build_response_record(page: dict, record_id: str, date: str) -> Record:
    payload = page["payload"] or b""
    url = _UNSAFE_IN_URL.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    return Record([], _HTTP_HEADER_TEMPLATE % len(payload) + payload).with_fields(
        {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": url,
            "Page-ID": None if page["page_id"] is None else str(page["page_id"]),
            "Content-Type": "application/http;msgtype=response",
            "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        }
    )


def _record_to_row(record: Record, include_payload: bool) -> dict:
    header = record.header()
    row = {
        "record_id": header.get("warc-record-id"),
        "record_type": header.get("warc-type"),
        "page_id": int(header["page-id"]) if "page-id" in header else None,
        "url": header.get("warc-target-uri"),
        "date": header.get("warc-date"),
        "refers_to_id": header.get("warc-refers-to"),
        "payload_digest": header.get("warc-payload-digest", "")
        .partition(":")[2]
        .upper()
        or None,
    }
    if row["record_type"] == "response":
        _, payload = record.head_and_payload()
        row |= {"payload_digest": sha1_base32(payload), "payload_bytes": len(payload)}
        row["payload"] = payload if include_payload else None
    return row


def _rewrite_records(
    records: Iterable[Record], revisits: Iterator[dict], run_id: uuid.UUID
) -> Iterator[Record]:
    """Refresh headers and convert duplicates to revisits. Both inputs must be in position order."""
    next_revisit = next(revisits, None)
    for position, record in enumerate(records):
        record = _refresh_headers(record, run_id)
        if next_revisit and next_revisit["position"] == position:
            record = _build_revisit_record(record, next_revisit["original"], run_id)
            next_revisit = next(revisits, None)
        yield record


def _refresh_headers(record: Record, run_id: uuid.UUID) -> Record:
    record_type = record.header().get("warc-type")
    # Preserve a revisit's WARC-Refers-To, since its original may be in an external archive.
    id_fields = (
        _ID_FIELDS if record_type == "revisit" else (*_ID_FIELDS, "warc-refers-to")
    )
    fields = [
        (name, _record_id(run_id, value) if name.lower() in id_fields else value)
        for name, value in record.fields
    ]
    updated = Record(fields, record.block)
    if record_type != "response":
        return updated
    _, payload = record.head_and_payload()
    return updated.with_fields({"WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}"})


def _build_revisit_record(record: Record, original: dict, run_id: uuid.UUID) -> Record:
    http_headers, _ = record.head_and_payload()
    return Record(record.fields, http_headers).with_fields(
        {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"]
            and _record_id(run_id, original["record_id"]),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
            "WARC-Truncated": "length" if http_headers else None,
        }
    )
