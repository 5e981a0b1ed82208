"""Builders for small test tables. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from remitlake.schemas import CURRENCIES, GLOBAL_METRICS, LINES, MESSAGES, TRANSACTIONS

TRANSACTION_HEADER = ",".join(TRANSACTIONS.columns)
RATE_HEADER = ",".join(CURRENCIES.columns)


class Transaction(NamedTuple):
    operation_id: str | None
    sender: str | None
    receiver: str | None
    currency: str | None
    country: str | None
    status: str | None
    kind: str | None
    amount: float | None
    time: datetime | None


def at(time: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(time) if isinstance(time, str) else time


def tx(
    time: str | datetime | None = "2024-01-01 12:00",
    amount: float | None = 10,
    *,
    op: str | None = "op",
    sender: str | None = "1",
    receiver: str | None = "2",
    currency: str | None = "840",
    country: str | None = "usa",
    status: str | None = "done",
    kind: str | None = "transfer",
) -> Transaction:
    """Build a transaction that is valid and in dollars by default."""
    amount = None if amount is None else float(amount)
    return Transaction(
        op, sender, receiver, currency, country, status, kind, amount, at(time)
    )


def quote(
    source_currency: str | None,
    target_currency: str | None,
    time: str | datetime,
    rate: float | None,
) -> tuple:
    return (source_currency, target_currency, at(time), rate)


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: StructType | str = TRANSACTIONS.schema,
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_rates_df(spark: SparkSession, rows: Iterable[Sequence] = ()) -> DataFrame:
    return make_df(spark, rows, CURRENCIES.schema)


def csv_line(row: Sequence) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(row)
    return buffer.getvalue()


def json_message(row: Transaction, **options: object) -> str:
    return json.dumps(
        dict(zip(TRANSACTIONS.columns, row, strict=True)), default=str, **options
    )


def write_file(
    path: Path, rows: Iterable[Sequence | str], header: str = TRANSACTION_HEADER
) -> None:
    """Write a CSV file. Rows passed as strings are written verbatim."""
    lines = [header, *(row if isinstance(row, str) else csv_line(row) for row in rows)]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def write_snapshot(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write a snapshot folder. Omitted tables are written empty."""
    schemas = {
        "stg_transactions": TRANSACTIONS.schema,
        "stg_currencies": CURRENCIES.schema,
        "mart_prior": GLOBAL_METRICS.schema,
        "transaction_lines": LINES,
        "rate_lines": LINES,
        "topic_messages": MESSAGES,
    }
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


_ACCOUNTS = [
    *"1234567" * 6,
    "007",
    "7.0",
    "+7",
    " 7 ",
    ".5",
    "9" * 20,
    "0",
    "-1",
    "",
    "1e3",
    None,
]
_CURRENCIES = [*["840", "978"] * 6, "036", "036", "997", "392", "", None]
_COUNTRIES = [
    "germany",
    "germany",
    "uk",
    "USA",
    "korea, south",
    "côte d'ivoire",
    "\U0001f30d",
    None,
]
_STATUSES = [
    *["done"] * 12,
    *["queued"] * 4,
    "processing",
    "blocked",
    "cancelled",
    "Done",
    "",
    None,
]
_KINDS = [
    "transfer",
    "transfer",
    "refund",
    'say "hi"',
    "back\\slash",
    " padded ",
    "",
    None,
]
_AMOUNTS = [*[8.0, 8.0, 8.0, 16.0, -8.0] * 3, 0.0, -0.0, 0.125, 1048576.5, None]
_RATES = [0.5, 1.0, 1.0625, 1.25, 2.0, 16.0, 0.0, -2.0, None]
# These dates cover a year boundary, a month with no data and New York's spring DST transition.
_DAYS = [
    "2023-11-30",
    "2023-12-31",
    "2024-01-01",
    "2024-01-08",
    "2024-03-09",
    "2024-03-10",
]


def _random_timestamp(rng: random.Random) -> datetime:
    """Sample a timestamp from a few offsets, so ties and exact minute or hour gaps are common."""
    minutes = rng.choice([0, 1, 30, 60, 61, 120, 150, 180, 1410, 1439])
    micros = rng.choice([0, 0, 0, 1, 59_999_999])
    return at(rng.choice(_DAYS)) + timedelta(minutes=minutes, microseconds=micros)


def make_edge_case_transactions(count: int, seed: int) -> list[Transaction]:
    """Generate low-cardinality transactions with many nulls, ties and duplicates.

    About a third of the rows share one operation ID, making it a hot key.
    """
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        currency = rng.choice(_CURRENCIES)
        in_usa = currency in ("840", "997", None) and rng.random() < 0.5
        row = tx(
            None if rng.random() < 0.03 else _random_timestamp(rng),
            rng.choice(_AMOUNTS),
            op="hot" if rng.random() < 0.33 else f"op{rng.randrange(count // 4 + 1)}",
            sender=rng.choice(_ACCOUNTS),
            receiver=rng.choice(_ACCOUNTS),
            currency=currency,
            country="usa" if in_usa else rng.choice(_COUNTRIES),
            status=rng.choice(_STATUSES),
            kind="wide" * 6 if rng.random() < 0.02 else rng.choice(_KINDS),
        )
        rows += [row] * rng.choice([1, 1, 1, 1, 2, 3])
    return rows


def make_edge_case_quotes(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    codes = list(dict.fromkeys(_CURRENCIES))
    return [
        quote(
            rng.choice(codes),
            rng.choice(codes),
            _random_timestamp(rng),
            rng.choice(_RATES),
        )
        for _ in range(count)
    ]


def _make_delivery_lines(
    rows: list, time_index: int, header: str, file_names: list[str], seed: int
) -> list:
    rng = random.Random(seed)
    lines = []
    for day_offset, cutoff in enumerate(
        ["2024-01-01 01:00", "2024-03-09", "2024-03-09", "2025"]
    ):
        delivery_date = date(2024, 4, 1 + day_offset)
        for file_name in rng.sample(file_names, max(1, len(file_names) - 1)):
            eligible_rows = [
                row for row in rows if str(row[time_index] or "") <= cutoff
            ]
            csv_lines = [
                csv_line(row)
                for row in rng.sample(eligible_rows, len(eligible_rows) * 2 // 3)
            ]
            csv_lines += [
                line[: rng.randrange(len(line))] for line in rng.sample(csv_lines, 8)
            ]
            csv_lines += [
                "",
                "  ",
                header,
                f"{csv_lines[0]},extra",
                csv_lines[1].replace(".", ".."),
            ]
            csv_lines.append(f"{csv_lines[2]}\r")
            rng.shuffle(csv_lines)
            content = (
                [header]
                if file_name.startswith("only")
                else [f"\ufeff{header}", *csv_lines]
            )
            lines += [
                (delivery_date, file_name, line_no, line)
                for line_no, line in enumerate(content, 1)
            ]
    return lines


def make_edge_case_messages(rows: list[Transaction], seed: int) -> list[tuple]:
    rng = random.Random(seed)
    messages = [
        (json_message(row, indent=rng.choice([None, 1])), row.time) for row in rows
    ]
    valid_json = json_message(tx())
    invalid_payloads = [
        None,
        "",
        "42",
        "null",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + valid_json,
        f"{valid_json} x",
    ]
    invalid_payloads += [
        valid_json.replace("10.0", invalid_amount)
        for invalid_amount in ('"10"', "true", "[1]")
    ]
    messages += [(payload, None) for payload in invalid_payloads]
    delays = [
        timedelta(0),
        timedelta(hours=2, minutes=1),
        timedelta(hours=25),
        timedelta(days=3),
    ]
    return [
        (
            offset,
            offset % 3,
            (event_time or _random_timestamp(rng)) + rng.choice(delays),
            None,
            payload,
        )
        for offset, (payload, event_time) in enumerate(messages)
    ]


def write_edge_case_snapshot(folder: Path, seed: int = 7) -> str:
    """Write a snapshot in which every table contains the edge cases its schema allows."""
    transactions = make_edge_case_transactions(900, seed)
    quotes = make_edge_case_quotes(140, seed)
    revised_quotes = [(*original[:3], 3.0) for original in quotes[:40]]
    mart_rows = [
        (at(day).date(), code, total, 3, 1.5, 2)
        for day in ("2023-10-01", "2024-01-01", "2024-01-20", "2024-03-09")
        for code, total in (
            ("840", 1.0),
            ("840", 2.0),
            ("555", None),
            (None, 4.0),
            (None, 4.0),
        )
    ]
    new_transactions = [
        tx(f"2024-03-1{day} 09:00", op=f"new{day}", currency="392") for day in (1, 2, 3)
    ]
    file_names = ["a.csv", "with space+%.csv", "sub/x=1.csv", "only header.csv"]
    return write_snapshot(
        folder,
        stg_transactions=transactions,
        stg_currencies=quotes,
        mart_prior=mart_rows,
        transaction_lines=_make_delivery_lines(
            [*transactions[:200], *new_transactions],
            8,
            TRANSACTION_HEADER,
            file_names,
            seed,
        ),
        rate_lines=_make_delivery_lines(
            [*quotes[:80], *revised_quotes], 2, RATE_HEADER, ["rates.csv"], seed
        ),
        topic_messages=make_edge_case_messages(
            [*transactions[:500], *transactions[:60], *new_transactions], seed
        ),
    )
