import gzip
import random
import zlib
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import lit

from shelfcast.llm import warc
from shelfcast.llm.warc_format import base32_sha1, parse_records

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic pages, including a payload that resembles a WARC record and a URL that attempts header injection.
ROWS = [
    (5, "http://example.org/copy", "<p>é</p>"),
    (3, "http://example.org/first", "<p>é</p>"),
    (None, "http://example.org/unnumbered", "<p>é</p>"),
    (7, None, None),
    (8, "http://example.org/empty", ""),
    (
        9,
        "http://example.org/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00",
    ),
    (10, "http://example.org/twice", "repeated row"),
    (10, "http://example.org/twice", "repeated row"),
    (10, "http://example.org/twice", "same id, other payload"),
]


def _write(spark, rows, path, **options):
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        dict.fromkeys(["payload", "capture", "date"], lit(1))
    )
    warc.write_archives(warc.pages_to_captures(pages), str(path), **options)


def _read_resolved_records(spark, path):
    return warc.resolve_revisits(warc.read_archives(spark, str(path))).collect()


def _iter_gzip_members(path):
    for file in path.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def test_round_trip_preserves_rows_and_payloads(spark, tmp_path):
    _write(spark, ROWS, tmp_path / "out", records_per_file=2)
    records = _read_resolved_records(spark, tmp_path / "out")
    assert Counter((r.page_id, r.payload.decode()) for r in records) == Counter(
        (r[0], r[2] or "") for r in ROWS
    )
    assert all(
        (r.payload_digest, r.payload_bytes) == (base32_sha1(r.payload), len(r.payload))
        for r in records
    )
    revisits = [record for record in records if record.record_type == "revisit"]
    assert Counter((r.page_id, r.refers_to) for r in revisits) == Counter(
        [(5, 3), (None, 3), (8, 7), (10, 10)]
    )
    records_by_id = {record.record_id: record for record in records}
    assert len(records_by_id) == len(ROWS)
    for revisit in revisits:
        original = records_by_id[revisit.refers_to_record]
        assert (original.record_type, original.page_id, original.refers_to) == (
            "response",
            revisit.refers_to,
            None,
        )
    assert {"about:blank", "http://example.org/a%20b%0D%0AWARC-Type:%20revisit"} < {
        record.url for record in records
    }


def test_records_are_valid_gzip_members_and_payloads_are_deduplicated(spark, tmp_path):
    _write(spark, ROWS, tmp_path / "out")
    members = list(_iter_gzip_members(tmp_path / "out"))
    assert len(members) == len(ROWS)
    assert b"".join(members).count("<p>é</p>".encode()) == 1
    for member in members:
        header, _, body = member.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, body[-4:], int(fields["Content-Length"])) == (
            "WARC/1.1",
            b"\r\n\r\n",
            len(body) - 4,
        )
        assert fields["WARC-Block-Digest"] == f"sha1:{base32_sha1(body[:-4])}"
        assert (
            ("WARC-Refers-To" in fields)
            == ("WARC-Profile" in fields)
            == (fields["WARC-Type"] == "revisit")
        )


def test_empty_payload_matches_known_digest():
    assert base32_sha1(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_record_over_16_mib_round_trips(spark, tmp_path):
    html = random.Random(0).randbytes(1024).hex() * 8500
    _write(
        spark,
        [(1, "http://example.org/", html), (2, "http://example.org/next", "small")],
        tmp_path / "out",
    )
    records = warc.read_archives(spark, str(tmp_path / "out"), payloads=False).select(
        "page_id", "payload_digest"
    )
    assert dict(records.collect()) == {
        1: base32_sha1(html.encode()),
        2: base32_sha1(b"small"),
    }


def _make_external_record(record_type: str, block: bytes, *fields: str) -> bytes:
    header = "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type: {record_type}",
            *fields,
            f"Content-Length: {len(block)}",
        ]
    )
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_archives_are_deduplicated_across_files_and_writers(spark, tmp_path):
    crawl = [
        (page, f"http://example.org/{page}", "hot" if page % 2 else f"own {page}")
        for page in range(1, 41)
    ]
    _write(spark, crawl, tmp_path / "in" / "ours", min_bytes=4)
    assert {
        record.record_type for record in _read_resolved_records(spark, tmp_path / "in")
    } == {"response"}
    # Synthetic third-party archive with a folded header and a revisit whose response is missing.
    external_records = [
        _make_external_record("warcinfo", b"software: none"),
        _make_external_record(
            "response",
            b"HTTP/1.0 404 Gone\r\n\r\nhot",
            "WARC-Target-URI:",
            " <http://example.net/>",
        ),
        _make_external_record(
            "revisit",
            b"",
            "WARC-Record-ID: <a>",
            f"WARC-Payload-Digest: sha1:{base32_sha1(b'own 2')}",
        ),
        _make_external_record(
            "revisit",
            b"",
            "WARC-Record-ID: <b>",
            f"WARC-Payload-Digest: sha1:{base32_sha1(b'lost')}",
        ),
    ]
    (tmp_path / "in" / "theirs.warc").write_bytes(b"".join(external_records))

    unresolved_revisits = warc.deduplicate_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert [record.record_id for record in unresolved_revisits.collect()] == ["<b>"]
    records = _read_resolved_records(spark, tmp_path / "out")
    assert Counter(record.refers_to for record in records) == {None: 21, 1: 20, 2: 1}
    assert [r.http_head for r in records if r.url == "http://example.net/"] == [
        b"HTTP/1.0 404 Gone\r\n\r\n"
    ]


def test_oversized_gzip_archive_is_streamed_losslessly(spark, tmp_path):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.sources.binaryFile.maxLength", "1000")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    # Synthetic non-UTF-8 payloads containing complete and partial record start markers.
    fragments = [
        b"WARC/",
        b"WARC",
        b"WAR",
        b"W",
        b"\r\n\r\n",
        b"\xef\xbb\xbf",
        b"\0",
        rng.randbytes(3000),
    ]
    payloads = [
        b"".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)
    ]
    members = [
        gzip.compress(_make_external_record("response", payload))
        for payload in payloads
    ]
    for i in range(3):
        (tmp_path / f"{i}.warc.gz").write_bytes(b"".join(members[i::3]))
    records = warc.read_archives(session, str(tmp_path)).collect()
    assert Counter(record.payload for record in records) == Counter(payloads)


def test_truncated_gzip_file_fails_the_job(spark, tmp_path):
    # The file is intentionally truncated.
    (tmp_path / "cut.warc.gz").write_bytes(
        (2 * gzip.compress(_make_external_record("response", b"payload")))[:-30]
    )
    with pytest.raises(Py4JJavaError, match="cut.warc.gz"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records(spark, tmp_path):
    _write(spark, [], tmp_path / "out")
    assert _read_resolved_records(spark, tmp_path / "out") == []


# Both archives are intentionally corrupt.
@pytest.mark.parametrize(
    "archive",
    [
        b"<html>",
        gzip.compress(_make_external_record("response", b"payload")[:-9], mtime=0),
    ],
)
def test_corrupt_archive_raises(archive):
    with pytest.raises(ValueError, match="record"):
        list(parse_records([archive]))
