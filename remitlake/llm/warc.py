"""Write web pages as WARC archives and read archives of any size in parallel splits.

A task that starts mid-file cannot distinguish a top-level record from one embedded in a payload,
such as a nested archive. Each task therefore emits every candidate in its split with the offset
of its successor. Only candidates reachable from the start of the file are valid. Pointer jumping
finds them, first within each split and then across splits in O(log n) joins. Valid records are
then read directly from the file, so payloads are never shuffled.

Tasks read archives by byte range through Arrow file systems: local, S3, GCS, Azure or HDFS.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    first,
    length,
    lit,
    sequence,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from remitlake.llm.columns import get_shuffle_partitions
from remitlake.llm.warc_records import BLANK_LINE, Split, encode_record
from remitlake.operators.skew import lookup_join
from remitlake.sources.filesystem import Location
from remitlake.sources.scratch import IterationState, materialize
from remitlake.sources.task_files import resolve_filesystem

SPLIT_BYTES = 4 << 20
PAGE_ID_FIELD = "page-id"
DAMAGED = "damaged"

# Standard WARC profile for revisit records that reference an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: Location,
    min_revisit_bytes: int = 100,
    gzip_level: int | None = 3,
    captured_at: datetime | None = None,
) -> int:
    """Write one WARC record per page to a new or empty directory and return the record count.

    Reads ``page_id``, ``url`` and ``html`` and ignores other columns. The payload is the UTF-8
    HTML, with no size limit, or empty if null. A null URL becomes ``about:blank``, and invalid URL
    characters are percent-encoded.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest page id is written as
    a response and the others as revisits of it. Rows tied for the smallest id and rows with a null
    id are all responses.

    Empty input produces no files. Files are committed only when complete, so task retries are safe.
    """
    if output_dir.glob("*"):
        raise FileExistsError(f"{output_dir.uri} is not empty")
    output_dir.make_folder()
    output_uri = output_dir.absolute_uri()
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    payload = coalesce(col("html").cast("binary"), lit(b""))
    page_id = col("page_id")
    hashed_pages = pages.select(
        page_id.cast("long"),
        "url",
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    duplicates = (
        hashed_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(page_id).alias("original"), F.max(page_id).alias("last"))
        .where("original < last")
        .drop("last")
    )
    annotated = lookup_join(
        hashed_pages, materialize(duplicates), ["digest"], "left"
    ).withColumn("original", when(page_id > col("original"), col("original")))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (page for batch in batches for page in batch.to_pylist())
        records = (_encode_page_record(page, date, gzip_level) for page in pages)
        suffix = ".warc" if gzip_level is None else ".warc.gz"
        yield pa.record_batch({"records": [_write_file(records, output_uri, suffix)]})

    return (
        annotated.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def read_archives(input_dir: Location, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a directory, one row per record.

    The columns are ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``,
    ``headers`` (keyed by lowercase name), and the content block as ``http_head`` and ``payload``.
    Missing fields are null. The first corrupt record in a file produces one ``damaged`` row, and
    the rest of that file is skipped. Empty files and directories produce no rows. A record may
    span any number of splits, and ``split_bytes`` does not affect the result.
    """
    spark = input_dir.spark
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = reader.load(input_dir.uri, "binaryFile").where("length > 0")
    split_offsets = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = files.select(
        col("path").alias("file"), explode(split_offsets).alias("offset")
    )

    def repartition_splits(df: DataFrame) -> DataFrame:
        return df.repartition(get_shuffle_partitions(spark), "file", "offset")

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_candidate_links(uri, split)
            for uri, _, split in _open_splits(batches, split_bytes)
        )

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, offset, split in _open_splits(batches, split_bytes):
            yield pa.RecordBatch.from_pylist(
                list(_iter_split_records(uri, split, offset)), _RECORDS_SCHEMA
            )

    links = repartition_splits(splits).mapInArrow(
        find_links, "file string, offset long, successor long, exit long"
    )
    entry_offsets = splits.where("offset = 0").union(
        _find_reachable_exits(materialize(links))
    )
    return repartition_splits(entry_offsets).mapInArrow(
        read_records, from_arrow_schema(_RECORDS_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given columns of the record referenced by ``refers_to``.

    Expects materialized records. The struct is null if the reference is null or has no match.
    """
    revisits = records.where(col("refers_to").isNotNull())
    referenced_ids = revisits.select(col("refers_to").alias("record_id")).distinct()
    originals = (
        records.join(referenced_ids, "record_id", "left_semi")
        .groupBy(col("record_id").alias("refers_to"))
        .agg(first(struct(*columns)).alias("original"))
    )
    resolved = lookup_join(
        revisits.drop("original"), materialize(originals), ["refers_to"], "left"
    )
    non_revisits = records.drop("original").where(col("refers_to").isNull())
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def page_id_of_record() -> Column:
    """Extract the page id header written by `write_archives`, or null for other records."""
    return col("headers")[PAGE_ID_FIELD].try_cast("long")


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _encode_page_record(page: dict, date: str, gzip_level: int | None) -> bytes:
    is_revisit = page["original"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", string.punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Refers-To": (
            _record_id(page["original"], page["digest"]) if is_revisit else None
        ),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        PAGE_ID_FIELD.title(): page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_head = _HTTP_HEAD % len(page["payload"]) + BLANK_LINE
    return encode_record(
        headers, http_head if is_revisit else http_head + page["payload"], gzip_level
    )


def _write_file(records: Iterator[bytes], output_uri: str, suffix: str) -> int:
    """Write to a hidden temp file for this task attempt, then rename it to the final part file."""
    first_record = next(records, None)
    if first_record is None:
        return 0
    task, (fs, path) = TaskContext.get(), resolve_filesystem(output_uri)
    temp_path = f"{path}/.attempt-{task.taskAttemptId()}"
    count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for record in chain([first_record], records):
            stream.write(record)
            count += 1
    fs.move(temp_path, f"{path}/part-{task.partitionId():05}{suffix}")
    return count


def _open_splits(
    batches: Iterable[pa.RecordBatch], split_bytes: int
) -> Iterator[tuple[str, int, Split]]:
    """Yield each row's URI, offset and a `Split` from that offset to the next split boundary."""
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        uri, offset = row["file"], row["offset"]
        fs, path = resolve_filesystem(uri)
        with fs.open_input_file(path) as file:
            yield uri, offset, Split(
                file, offset, (offset // split_bytes + 1) * split_bytes
            )


def _find_candidate_links(uri: str, split: Split) -> pa.RecordBatch:
    """Return each candidate's successor and the offset where its chain exits the split, if any."""
    offsets, successors = np.array(list(split.candidates()), np.int64).reshape(-1, 2).T
    next_idx = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    tail_idx = np.where(
        offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
    )
    while not np.array_equal(tail_idx, tail_idx[tail_idx]):
        tail_idx = tail_idx[tail_idx]
    exits = pa.array(successors[tail_idx], mask=successors[tail_idx] < split.stop)
    columns = [
        pa.repeat(uri, len(offsets)),
        pa.array(offsets),
        pa.array(successors),
        exits,
    ]
    return pa.record_batch(columns, ["file", "offset", "successor", "exit"])


def _find_reachable_exits(links: DataFrame) -> DataFrame:
    """Return the ``file`` and ``exit`` offset of every split exit reachable from offset 0.

    Uses pointer jumping: each iteration marks the targets of reached nodes and doubles the
    distance that every pointer covers.
    """
    reached, jump = col("reached"), col("jump")
    exits = links.select("file", col("exit").alias("offset")).distinct()
    entries = links.where("offset = 0").union(
        links.join(exits, ["file", "offset"], "left_semi")
    )
    initial = entries.select(
        "file",
        "offset",
        "exit",
        col("exit").alias("jump"),
        expr("offset = 0").alias("reached"),
    )
    state = IterationState(links.sparkSession)
    is_active = reached & jump.isNotNull()
    nodes, active_count = state.advance(initial, count_if(is_active))
    while active_count:
        targets = nodes.where(is_active).select(
            "file", jump.alias("offset"), reached.alias("marked")
        )
        next_hops = nodes.select(
            "file", col("offset").alias("jump"), jump.alias("further")
        )
        updated = (
            nodes.join(targets, ["file", "offset"], "left")
            .join(next_hops, ["file", "jump"], "left")
            .withColumns(
                {"jump": col("further"), "reached": coalesce("marked", reached)}
            )
        )
        nodes, active_count = state.advance(
            updated.select(*initial.columns), count_if(is_active)
        )
    return nodes.where(reached & col("exit").isNotNull()).select("file", "exit")


def _iter_split_records(uri: str, split: Split, offset: int) -> Iterator[dict]:
    """Yield the records from a verified offset to the end of its split."""
    while offset < split.stop:
        if (parsed := split.record_at(offset)) is None:
            yield {"file": uri, "offset": offset, "record_type": DAMAGED}
            return
        (headers, payload), end = parsed
        http_head = None
        if headers.get("content-type", "").startswith("application/http"):
            http_head, _, payload = payload.partition(BLANK_LINE)
        yield {
            "file": uri,
            "offset": offset,
            "record_type": headers.get("warc-type"),
            "record_id": headers.get("warc-record-id"),
            "refers_to": headers.get("warc-refers-to"),
            "url": headers.get("warc-target-uri"),
            "headers": headers,
            "http_head": http_head,
            "payload": payload,
        }
        offset = end
