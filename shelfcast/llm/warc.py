"""Read and write WARC archives with payload deduplication, and resolve revisit records to their responses.

A *capture* is a row of ``page_id``, ``url``, ``date`` (ISO 8601 string), ``http_head`` and ``payload``.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    endswith,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    row_number,
    sha1,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from shelfcast.functions.columns import alias_columns
from shelfcast.llm.arrays import CHUNK_BYTES, text_slices
from shelfcast.llm.frames import STEP_SETTINGS, map_batches, materialize_shared
from shelfcast.llm.skew import salted_join
from shelfcast.llm.warc_format import (
    EMPTY_GZIP_MEMBER,
    RECORD_START,
    format_record,
    parse_records,
)
from shelfcast.operators.ranking import deduplicate_by_key
from shelfcast.scratch import scratch_scope
from shelfcast.session import override_sql_conf
from shelfcast.sources.folders import move_dir, glob_basenames

UNKNOWN_DATE = "1970-01-01T00:00:00Z"
RECORDS_PER_FILE = 10_000

_HEADER_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, date string, refers_to_record string, "
    "payload_digest string, payload_bytes long"
)
_PLAIN_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n"
_HTML_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def pages_to_captures(pages: DataFrame, date: str = UNKNOWN_DATE) -> DataFrame:
    """Convert rows of ``page_id``, ``url`` and ``html`` to captures. The payload is the UTF-8 HTML, or empty if null."""
    payload = coalesce("html", lit("")).cast("binary")
    http_header = format_string(_HTML_HTTP_HEADER, length(payload)).cast("binary")
    return pages.select(
        "page_id",
        "url",
        *alias_columns(date=lit(date), http_head=http_header, payload=payload),
    )


def _with_digests(captures: DataFrame) -> DataFrame:
    """Fill nulls in the required fields, and add the payload hashes (``sha1``, ``check``) and the ``capture`` key."""
    payload = coalesce("payload", lit(b""))
    columns = alias_columns(
        date=coalesce(regexp_replace("date", r"\s", ""), lit(UNKNOWN_DATE)),
        http_head=coalesce(
            "http_head",
            format_string(_PLAIN_HTTP_HEADER, length(payload)).cast("binary"),
        ),
        payload=payload,
        sha1=unhex(sha1(payload)),
        # SHA-1 collisions can be crafted; a second hash distinguishes the known colliding payloads.
        check=xxhash64(payload),
    )
    key_json = to_json(struct("page_id", "url", "date", "sha1", "check"))
    return captures.select("page_id", "url", *columns).withColumn(
        "capture", unhex(sha1(key_json))
    )


def _with_originals(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ``original`` that each duplicate capture refers to. Only headers are shuffled by digest, never payloads."""
    header = struct(
        isnull("page_id").alias("unnumbered"), "page_id", "date", "capture", "url"
    )
    eligible = captures.where(length("payload") >= min_bytes)
    headers = materialize_shared(
        eligible.select(
            "capture", *alias_columns(digest=struct("sha1", "check"), header=header)
        )
    )
    digest_groups = headers.groupBy("digest").agg(
        *alias_columns(original=F.min("header"), records=count("*"))
    )
    duplicate_digests = digest_groups.where("records > 1").select("digest", "original")
    originals = salted_join(
        headers.select("capture", "digest").distinct(),
        duplicate_digests,
        "digest",
        "capture",
    )

    duplicate_index = (
        row_number().over(Window.partitionBy("capture").orderBy("http_head")) - 1
    )
    joined = captures.withColumn("repeat", duplicate_index).join(
        originals.drop("digest"), "capture", "left"
    )
    is_revisit = (col("original.capture") != col("capture")) | (col("repeat") > 0)
    return joined.withColumn("original", when(is_revisit, col("original")))


def _gzip_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["payload"]):
            yield pa.record_batch(
                {
                    "member": [
                        format_record(record) for record in batch[row_slice].to_pylist()
                    ]
                }
            )


def write_archives(
    captures: DataFrame,
    path: str,
    min_bytes: int = 0,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write one record per capture to ``.warc.gz`` files in a new directory, each as a separate gzip member.

    Payloads of at least ``min_bytes`` are deduplicated: the capture with the smallest ``page_id`` (nulls
    last, ties broken by earliest date) becomes the response, and the rest, including its exact duplicates,
    become revisits. Record ids are derived from the content, so they are stable across task retries. A null
    payload is written as empty, a null URL as ``about:blank``, and control characters in URLs are percent-encoded.
    """
    spark = captures.sparkSession
    # Spark's text writer commits files safely on any file system, but appends a separator to each row.
    # A gzip member under 16 MiB ends in a zero byte, so strip that byte and let the separator restore it.
    # Any other member is first padded with an empty member, which does end in a zero byte.
    member = col("member")
    empty_member = lit(EMPTY_GZIP_MEMBER)
    padded = when(endswith(member, lit(b"\0")), member).otherwise(
        concat(member, empty_member)
    )
    with scratch_scope(spark), override_sql_conf(spark, STEP_SETTINGS):
        members = map_batches(
            _with_originals(_with_digests(captures), min_bytes),
            _gzip_members,
            "member binary",
        )
        lines = members.select(substring(padded, 1, length(padded) - 1).cast("string"))
        lines.write.option("maxRecordsPerFile", records_per_file).text(
            path, compression="none", lineSep="\0"
        )
    for name in glob_basenames(spark, f"{path}/part-*.txt"):
        move_dir(spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc.gz")


def _read_archive_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read each archive ``file`` as consecutive ``part`` rows within a single task.

    The text reader decompresses a gzipped file as a stream. It would split an uncompressed file across tasks,
    which could not distinguish a real record from one embedded in a payload, so those files are read whole.
    """
    separator = RECORD_START.decode()
    file_path = col("_metadata.file_path").alias("file")
    gzipped = spark.read.text(
        path, lineSep=separator, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    uncompressed = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.warc", recursiveFileLookup=True
    )
    return gzipped.select(file_path, col("value").cast("binary").alias("part")).union(
        uncompressed.select(file_path, "content")
    )


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read response and revisit records from the ``.warc`` and ``.warc.gz`` files at ``path``, skipping other types.

    ``payload_digest`` is computed from the payload for a response and taken from the header for a revisit.
    If ``payloads`` is false, tasks emit only headers. A ``.warc.gz`` file is streamed and may be any
    size; a ``.warc`` file is loaded into memory by one task, so it must be under 2 GB.
    """
    schema = DataType.fromDDL(
        _HEADER_SCHEMA + (", http_head binary, payload binary" if payloads else "")
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for _, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("file")
        ):
            for record in parse_records(row["part"] for row in rows):
                records.append(record)
                buffered_bytes += record["payload_bytes"] or 0
                if buffered_bytes >= CHUNK_BYTES or len(records) >= RECORDS_PER_FILE:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return map_batches(_read_archive_parts(spark, path), parse_batches, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload and ``payload_bytes`` from the first response with the same digest.

    ``refers_to`` is that response's ``page_id``, and is null for responses. A revisit with no matching
    response is kept, with ``resolved`` set to false and a null payload.
    """
    records = materialize_shared(records)
    responses, revisits = (
        records.where(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    first_responses = deduplicate_by_key(
        responses, ["payload_digest"], [asc_nulls_last("page_id"), "date", "record_id"]
    )
    originals = first_responses.select(
        "payload_digest", col("page_id").alias("refers_to"), *payload_cols
    )
    joined_revisits = salted_join(
        revisits.drop(*payload_cols), originals, "payload_digest", "record_id", "left"
    )
    return responses.unionByName(joined_revisits, allowMissingColumns=True).withColumn(
        "resolved", isnotnull("payload_bytes")
    )


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_bytes: int = 0
) -> DataFrame:
    """Rewrite archives, deduplicating payloads across all files.

    Returns the revisits that could not be rewritten because their responses are not under ``source``.
    """
    records = resolve_revisits(read_archives(spark, source))
    write_archives(records.where("resolved"), target, min_bytes)
    return records.where("NOT resolved")
