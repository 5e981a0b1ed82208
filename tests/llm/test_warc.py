"""Tests for WARC round trips, embedded records and corruption, using synthetic pages and files."""

from __future__ import annotations

import gzip
import random
from collections import Counter
from itertools import accumulate

import duckdb
import pytest

from remitlake.llm import queries
from remitlake.llm.warc import page_id_of_record, read_archives, write_archives
from remitlake.llm.warc_records import encode_record
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(
    record_id: str, block: bytes, gzip_level: int | None = None
) -> bytes:
    return encode_record(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, block, gzip_level
    )


@pytest.mark.parametrize("split_bytes", [37, 600, 1 << 20])
def test_ignores_records_embedded_in_payloads(folder, tmp_path, split_bytes):
    expected = []
    # Gzip level 0 leaves payloads uncompressed, so embedded gzip members remain visible.
    for file_name, gzip_level in (("deep/a b%.warc", None), ("b.warc.gz", 0)):
        embedded_records = b"".join(
            make_warc_record(f"decoy{n}", b"x" * n, gzip_level) for n in range(4)
        )
        # In the truncated payload, the last embedded record ends at the same offset as its
        # enclosing record, so it is followed by a real record.
        blocks = [
            embedded_records,
            b"",
            embedded_records[:-4],
            b"WARC/1.1\r\n\x1f\x8b\x08" * 9,
            b"plain",
        ] * 2
        records = [
            make_warc_record(str(n), block, gzip_level)
            for n, block in enumerate(blocks)
        ]
        (tmp_path / file_name).parent.mkdir(exist_ok=True)
        (tmp_path / file_name).write_bytes(b"".join(records))
        offsets = accumulate(map(len, records), initial=0)
        expected += [(next(offsets), str(n), block) for n, block in enumerate(blocks)]
    actual_df = read_archives(folder, split_bytes).select(
        "offset", "record_id", "payload"
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("split_bytes", [50, 1 << 20])
def test_corruption_is_flagged_and_rest_of_file_is_skipped(
    folder, tmp_path, split_bytes
):
    plain_record = make_warc_record("a", b"whole")
    gzipped_record = make_warc_record("b", b"whole", 6)
    (tmp_path / "gap.warc").write_bytes(plain_record + b"noise" + plain_record)
    (tmp_path / "cut.warc.gz").write_bytes(gzipped_record + gzipped_record[:-3])
    (tmp_path / "other.warc").write_bytes(b"not an archive" + plain_record)
    (tmp_path / "empty.warc").touch()
    assert_same_rows(
        read_archives(folder, split_bytes).select("offset", "record_type"),
        [
            *[(0, "resource")] * 2,
            *[
                (offset, "damaged")
                for offset in (0, len(plain_record), len(gzipped_record))
            ],
        ],
    )


def test_reads_warc_1_0_records_with_folded_and_long_headers(folder, tmp_path):
    url = "http://example.org/" + "a" * 50_000
    header = f"WARC/1.0\r\nwarc-type: metadata\r\nNote: one\r\n two\r\nWARC-Target-URI: {url}\r\n"
    (tmp_path / "a.warc").write_bytes(
        f"{header}content-length: 2\r\n\r\nhi\r\n\r\n".encode()
    )
    [row] = read_archives(folder).collect()
    assert (row.record_type, row.url, row.payload) == ("metadata", url, b"hi")
    assert (row.headers["note"], row.http_head) == ("one two", None)


@pytest.mark.parametrize("gzip_level", [None, 3])
def test_edge_case_pages_round_trip(spark, folder, tmp_path, gzip_level):
    html_bodies = [
        *EDGE_CASE_TEXTS,
        make_warc_record("decoy", b"x").decode(),
        generate_text(random.Random(1), 200_000),
    ]
    rows = [
        (n, "http://example.org/é\r\nX: y", html) for n, html in enumerate(html_bodies)
    ]
    rows += [(None, None, "y" * 100), *[(50, None, "y" * 100)] * 2]
    pages_df = with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA))
    assert write_archives(pages_df, folder / "out", gzip_level=gzip_level) == len(rows)

    records = (
        read_archives(folder / "out", 50_000)
        .withColumn("id", page_id_of_record())
        .collect()
    )
    assert Counter((row.id, row.payload) for row in records) == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in rows
    )
    assert {row.record_type for row in records} == {"response"}
    assert {row.url for row in records} == {
        "about:blank",
        "http://example.org/%C3%A9%0D%0AX:%20y",
    }
    for file in (tmp_path / "out").iterdir():
        content = (
            gzip.decompress(file.read_bytes()) if gzip_level else file.read_bytes()
        )
        assert content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    with pytest.raises(FileExistsError):
        write_archives(pages_df, folder / "out")


def test_empty_input_produces_no_files_or_records(spark, folder):
    assert write_archives(make_df(spark, [], PAGES_SCHEMA), folder / "out") == 0
    assert not folder.glob("out/*") and read_archives(folder / "out").isEmpty()


def test_query_matches_reference_sql(spark, either_size, tmp_path, small_dir):
    sample = queries.read_table(spark, small_dir, "pages").collect()
    html_bodies = [*["é" * 50] * 60, *["x" * 99, None, ""] * 2, sample[3].html]
    rows = [*sample, *((2000 - n, None, html) for n, html in enumerate(html_bodies))]
    make_df(spark, rows, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    with duckdb.connect() as conn:
        conn.read_parquet(str(tmp_path / "pages.parquet/*.parquet")).create_view(
            "pages"
        )
        expected = conn.sql(queries.ARCHIVED_PAGES_SQL).fetchall()
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)
    assert sum(row[3] == "revisit" for row in expected) == 60
