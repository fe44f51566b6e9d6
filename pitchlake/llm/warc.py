"""Write web pages as WARC archives, and read archives in parallel byte ranges.

A task that starts in the middle of a file cannot distinguish a record boundary from matching bytes
in a payload. Tasks therefore report only candidates, each with the offset at which its successor
would start. The actual records are the candidates reachable from the start of the file.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length
from pyspark.sql.pandas.types import from_arrow_schema

from pitchlake.llm import warc_format as warc
from pitchlake.llm.arrays import batch_by_size
from pitchlake.llm.dataflow import deduplicate_by_key, open_file_system, store
from pitchlake.operators.skew import build_lookup_table

RANGE_BYTES = 16 << 20

_BATCH_BYTES = 4 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "stated_digest": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``), uncompressed, to a new directory.

    Among pages with identical HTML of at least ``min_revisit_bytes``, the one with the largest ID
    is written as the response and the others as revisits that refer to it. Null HTML becomes empty,
    a null URL becomes ``about:blank``, and spaces and control characters in URLs are
    percent-encoded.

    Duplicate payloads are detected by digest only. The files are committed by Spark's own writer,
    so task retries do not produce duplicates.
    """
    payloads = deduplicate_by_key(pages, "page_id", "html").selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    large_payloads = payloads.where(length("payload") >= min_revisit_bytes)
    digests = store(
        large_payloads.selectExpr("page_id", "unhex(sha2(payload, 256)) AS digest")
    ).rows
    originals = build_lookup_table(
        digests, ["digest"], "max(page_id) AS original", "count(*) AS copies"
    )
    revisits = digests.join(originals.where("copies > 1"), "digest").where(
        "page_id != original"
    )
    revisits = store(revisits.select("page_id", "original"))
    annotated_payloads = payloads.join(revisits.lookup(), "page_id", "left")

    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    encode = partial(_encode_pages, date=f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}")
    records = annotated_payloads.mapInArrow(encode, "record binary").selectExpr(
        "string(record)"
    )
    records.write.text(output_dir, compression="none", lineSep=warc.BLANK_LINE.decode())


def read_archives(
    spark: SparkSession, input_dir: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the plain or per-record gzipped files under ``input_dir`` into one row per record.

    Each task reads ``range_bytes`` at a time, so one large file parallelises like many small ones.
    ``payload_digest`` is computed from the bytes that were read. Empty files have no records. A
    corrupt or truncated file fails the job rather than silently losing its remaining records.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(input_dir)
    )
    starts_expr = f"explode(sequence(0, length - 1, {range_bytes})) AS start"
    ranges = store(listing.where("length > 0").selectExpr("path", starts_expr)).rows
    num_ranges, max_start = ranges.agg(count("*"), F.max("start")).first()

    def repartition_ranges(df: DataFrame) -> DataFrame:
        return df.repartition(
            max(1, min(num_ranges, 4 * spark.sparkContext.defaultParallelism))
        )

    scan = partial(_scan, range_bytes=range_bytes)
    candidates = store(
        repartition_ranges(ranges).mapInArrow(
            scan, "path string, offset long, exit long"
        )
    ).rows
    entry_offsets = _find_range_entry_offsets(
        ranges, candidates, (max_start or 0) // range_bytes
    )
    read = partial(_read, range_bytes=range_bytes)
    return repartition_ranges(entry_offsets).mapInArrow(
        read, from_arrow_schema(_RECORD_SCHEMA)
    )


def index_pages(records: DataFrame) -> DataFrame:
    """List responses and revisits with the size and digest of their full payload.

    ``refers_to`` is the ``page_id`` of a revisit's response. If that response is missing from
    ``records``, ``refers_to`` and the payload size and digest are null.
    """
    payload_columns = ["payload_bytes", "payload_digest"]
    headers = store(
        records.select(
            "page_id", "record_type", "record_id", "refers_to_id", *payload_columns
        )
    ).rows
    responses = headers.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to_id", "page_id AS refers_to", *payload_columns
    )
    revisits = headers.where("record_type = 'revisit'").drop(*payload_columns)
    resolved_revisits = revisits.join(originals, "refers_to_id", "left")
    all_pages = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return all_pages.select("page_id", *payload_columns, "record_type", "refers_to")


def _find_range_entry_offsets(
    ranges: DataFrame, edges: DataFrame, max_hops: int
) -> DataFrame:
    """Find the first record ``offset`` in each range that is reachable from the start of its file.

    ``edges`` links each candidate to its first successor outside its range. Pointer jumping doubles
    the span of the edges and of the resolved chain on every pass, so n ranges take log n passes.
    """
    node_keys = ["path", "offset"]
    reachable = ranges.where("start = 0").toDF(*node_keys)
    if max_hops:
        targets = reachable.union(edges.select("path", "exit"))
        edges = edges.join(targets, node_keys, "left_semi")
    for _ in range(max_hops.bit_length()):
        edges = store(edges).rows
        reachable = store(
            reachable.union(edges.join(reachable, node_keys).select("path", "exit"))
        ).rows
        next_edges = edges.toDF("path", "via", "exit")
        edges = (
            edges.toDF(*node_keys, "via").join(next_edges, ["path", "via"]).drop("via")
        )
    return reachable


def _encode_pages(
    batches: Iterable[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = [_encode_page_record(date=date, **page) for page in batch.to_pylist()]
        yield pa.record_batch({"record": pa.array(records, pa.binary())})


def _encode_page_record(
    page_id: int, url: str | None, payload: bytes, original: int | None, date: str
) -> bytes:
    is_revisit = original is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": warc.record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00- \x7F]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{warc.payload_digest(payload)}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": warc.record_id(original) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return warc.encode_record(
        fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )


def _open_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, int, pa.NativeFile]]:
    """Yield the path, offset and open file handle for each (path, offset) row."""
    for batch in batches:
        for path, offset in zip(*(column.to_pylist() for column in batch.columns)):
            file_system, file_path = open_file_system(path)
            with file_system.open_input_file(file_path) as file:
                yield path, offset, file


def _detect_format(
    file: pa.NativeFile,
) -> tuple[re.Pattern, Callable[..., warc.Record | None]]:
    if warc.GZIP_MAGIC.match(file.read_at(warc.MAGIC_BYTES, 0)):
        return warc.GZIP_MAGIC, warc.read_gzip_record
    return warc.MAGIC, warc.read_record


class _PrefetchedFile:
    """A file wrapper that prefetches one byte range to reduce requests to remote storage."""

    def __init__(self, file: pa.NativeFile, start: int, end: int) -> None:
        self._file = file
        self._start = start
        self._size = file.size()
        self.content = file.read_at(min(end, self._size) - start, start)

    def size(self) -> int:
        return self._size

    def read_at(self, num_bytes: int, offset: int) -> bytes:
        buffer_offset = offset - self._start
        if buffer_offset + num_bytes <= len(self.content):
            return self.content[buffer_offset : buffer_offset + num_bytes]
        return self._file.read_at(num_bytes, offset)


def _scan(
    batches: Iterable[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each range's candidate offsets, each with its first successor beyond the range."""
    for path, start, file in _open_files(batches):
        magic, read_record = _detect_format(file)
        prefetched_file = _PrefetchedFile(
            file, start, start + range_bytes + warc.MAGIC_BYTES
        )
        candidate_offsets = (
            start + match.start() for match in magic.finditer(prefetched_file.content)
        )
        edges = [
            (offset, record.successor)
            for offset in candidate_offsets
            if offset < start + range_bytes
            and (record := read_record(prefetched_file, offset, False))
        ]
        if not edges:
            continue
        offsets, exit_offsets = np.array(edges, np.int64).T
        for _ in range(len(edges).bit_length()):
            next_indices = np.searchsorted(offsets, exit_offsets).clip(
                max=len(edges) - 1
            )
            exit_offsets = np.where(
                offsets[next_indices] == exit_offsets,
                exit_offsets[next_indices],
                exit_offsets,
            )
        batch = pa.record_batch(
            {"path": [path] * len(edges), "offset": offsets, "exit": exit_offsets}
        )
        yield batch.filter(exit_offsets >= start + range_bytes)


def _read(
    batches: Iterable[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for entry in _open_files(batches)
        for row in _read_range_records(*entry, range_bytes)
    )
    for batch_rows in batch_by_size(
        rows, lambda row: 1024 + row["payload_bytes"], _BATCH_BYTES
    ):
        yield pa.RecordBatch.from_pylist(batch_rows, _RECORD_SCHEMA)


def _read_range_records(
    path: str, offset: int, file: pa.NativeFile, range_bytes: int
) -> Iterator[dict]:
    """Yield the records from a verified offset to the end of its range."""
    _, read_record = _detect_format(file)
    end = min(offset - offset % range_bytes + range_bytes, file.size())
    prefetched_file = _PrefetchedFile(file, offset, end)
    while offset < end:
        record = read_record(prefetched_file, offset)
        if record is None:
            raise ValueError(
                f"{path} is damaged: no whole record starts at byte {offset}"
            )
        fields = record.fields
        payload = warc.extract_payload(record)
        page_id_match = re.fullmatch("-?[0-9]+", fields.get("page-id", ""))
        yield {
            "path": path,
            "offset": offset,
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"),
            "refers_to_id": fields.get("warc-refers-to"),
            "page_id": page_id_match and int(page_id_match[0]),
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "stated_digest": fields.get("warc-payload-digest"),
            "payload_digest": warc.payload_digest(payload),
            "payload_bytes": len(payload),
            "payload": payload,
        }
        offset = record.successor
