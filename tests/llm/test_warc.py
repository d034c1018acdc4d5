"""Test that WARC archives round-trip and revisit records resolve to their payloads.

All pages and archives are synthetic, and the malformed ones are intentional.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections import Counter

import pytest

from ebbline.llm import jobs, warc
from ebbline.llm.corpus import SCHEMAS
from ebbline.llm.warc_records import parse_records
from ebbline.operators.joins import MAX_ROWS_PER_KEY_CONF
from ebbline.session import BROADCAST_ROWS_SETTING
from tests.llm.support import generate_text, save, add_clashing_columns
from tests.support import create_df

NESTED_WARC_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\né\x00"
PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (9, "http://a.example/a b\r\nWARC-Type: request", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (2, "", None),
    (3, "http://ü.example/", ""),
    (4, "http://b.example/", NESTED_WARC_PAYLOAD),
    (4, "http://b.example/", NESTED_WARC_PAYLOAD),
    (4, "http://b.example/other", "other"),
    (-6, "http://c.example/", generate_text(1, 1000) * 500),
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def raw_record(record_type: str, record_id: str, block: bytes, *fields: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <urn:test:{record_id}>",
        *fields,
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}\r\n\r\n"])
    return header.encode() + block + b"\r\n\r\n"


def test_job_keeps_largest_page_id_per_payload(spark, tmp_path):
    result = jobs.warc_revisits(
        spark, save(spark, tmp_path, PAGES, "pages"), str(tmp_path / "out")
    )
    expected = Counter()
    for (page_id, _, html), refers_to in zip(
        PAGES, [9, None, 9, 3, None, 4, None, None, None]
    ):
        payload = (html or "").encode()
        record_type = "revisit" if refers_to else "response"
        expected[page_id, len(payload), digest(payload), record_type, refers_to] += 1
    assert Counter(map(tuple, result.collect())) == expected

    members = []
    for file in (tmp_path / "out" / "deduplicated").glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert len(members) == len(PAGES) and b"".join(members).count(b"<p>same</p>") == 1
    for member in members:
        header, _, block = member.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
        assert header.startswith(b"WARC/1.1\r\n") and int(
            fields["Content-Length"]
        ) == len(block)
        assert fields["WARC-Block-Digest"] == f"sha1:{digest(block)}"
        assert (fields["WARC-Type"] == "revisit") == ("WARC-Profile" in fields)


def test_payloads_round_trip_with_size_threshold_and_key_skew(
    spark, configure, tmp_path
):
    configure(BROADCAST_ROWS_SETTING, 0)
    configure(MAX_ROWS_PER_KEY_CONF, 20)
    pages = PAGES + [(i, "http://d.example/", "<p>same</p>") for i in range(10, 200)]
    source_dir = str(tmp_path / "source")
    target_dir = str(tmp_path / "target")
    pages_df = add_clashing_columns(
        create_df(spark, pages, SCHEMAS["pages"])
    ).repartition(3)
    assert warc.write_archives(pages_df, source_dir) == len(pages)
    assert warc.deduplicate_archives(
        spark, source_dir, target_dir, min_payload_bytes=1
    ) == len(pages)
    records = warc.resolve_revisits(
        warc.read_records(spark, target_dir, payloads=True)
    ).collect()
    assert Counter((row.page_id, row.payload) for row in records) == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in pages
    )
    assert Counter(row.refers_to for row in records) == {199: 192, 4: 1, None: 6}
    with pytest.raises(FileExistsError):
        warc.deduplicate_archives(spark, source_dir, target_dir)


def test_dedup_preserves_other_records_and_references_in_external_archives(
    spark, tmp_path
):
    content_type = "Content-Type: application/http;\r\n msgtype=response"
    http_header = b"HTTP/1.0 200 OK\n\n"
    (tmp_path / "one.warc").write_bytes(
        raw_record("warcinfo", "info", b"software: test")
        + raw_record("response", "first", http_header + b"body", content_type)
        + raw_record("request", "ask", b"GET /", "WARC-Concurrent-To: <urn:test:first>")
    )
    (tmp_path / "two.warc.gz").write_bytes(
        gzip.compress(
            raw_record("response", "second", b"body")
            + raw_record(
                "revisit", "old", b"", f"WARC-Payload-Digest: sha1:{digest(b'body')}"
            )
            + raw_record(
                "revisit", "stray", b"", "WARC-Refers-To: <urn:test:elsewhere>"
            )
        )
    )
    warc.deduplicate_archives(spark, str(tmp_path), str(tmp_path / "out"))
    content = b"".join(
        gzip.decompress(f.read_bytes()) for f in sorted(tmp_path.glob("out/*.gz"))
    )
    info, first, request, second, existing_revisit, orphan_revisit = (
        record.header() for record in parse_records(io.BytesIO(content), "out")
    )
    record_types = [header["warc-type"] for header in (info, first, second)]
    assert record_types == ["warcinfo", "revisit", "response"]
    assert (
        request["warc-concurrent-to"] == first["warc-record-id"] != "<urn:test:first>"
    )
    assert (
        first["warc-refers-to"]
        == existing_revisit["warc-refers-to"]
        == second["warc-record-id"]
    )
    assert orphan_revisit["warc-refers-to"] == "<urn:test:elsewhere>"
    resolved = warc.resolve_revisits(
        warc.read_records(spark, str(tmp_path / "out"))
    ).collect()
    assert Counter(row.payload_bytes for row in resolved) == {4: 3, None: 1}


@pytest.mark.parametrize(
    "content",
    [b"junk", b"WARC/1.1\r\n\r\n", raw_record("response", "cut", b"0123456789")[:-9]],
)
def test_malformed_archive_raises(content):
    with pytest.raises(ValueError, match="broken.warc"):
        list(parse_records(io.BytesIO(content), "broken.warc"))


def test_handles_empty_input(spark, tmp_path):
    assert jobs.warc_revisits(spark, save(spark, tmp_path, [], "pages")).collect() == []
