"""Synthetic test rows and files, many of them intentionally malformed."""

import csv
import io
import os
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schema import (
    CORE_SCHEMA,
    KEY_COLUMN,
    LINE_COLUMNS,
    RAW_SCHEMA,
    STAGING_SCHEMA,
)
from tillhouse.sources.datasets import SCHEMAS, get_table_path

HEADER = "Invoice,StockCode,Quantity,InvoiceDate,Price,Margin,Profit"


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_csv(*keys: str, quantity: int = 1, date: str = "2024-03-01 09:00") -> str:
    """Build CSV text with one record per line item key, e.g. "1001_A"."""
    records = [
        f"{key.replace('_', ',')},{quantity},{date},2.50,0.2,0.50" for key in keys
    ]
    return "\n".join([HEADER, *records, ""])


def drop(
    folder: Path, name: str, text: str, arrived_at: datetime = parse_utc("2024-07-01")
) -> None:
    """Write a file to the drop folder atomically, as a point-of-sale system should."""
    temp_path = folder / ".upload"
    path = folder / name
    path.parent.mkdir(exist_ok=True)
    temp_path.write_bytes(text.encode())
    os.utime(temp_path, (arrived_at.timestamp(), arrived_at.timestamp()))
    temp_path.replace(path)


def corrupt_checksum(folder: Path, name: str) -> Path:
    """Write an invalid checksum for a small file; reads fail until the returned path is deleted."""
    checksum_path = folder / f".{name}.crc"
    checksum_path.write_bytes(b"crc\0" + (512).to_bytes(4) + b"oops")
    return checksum_path


def make_line_item(**overrides) -> dict:
    row = {
        "invoice": "1001",
        "stockcode": "A",
        "description": "RED MUG",
        "quantity": 1,
        "invoicedate": parse_utc("2024-03-01 09:00"),
        "price": "2.50",
        "customer_id": "501",
        "country": "France",
        "desc_low": "red mug",
        "category": "kitchen",
        "margin": "0.2",
        "profit": "0.50",
    } | overrides
    return row | {name: Decimal(row[name]) for name in ("price", "margin", "profit")}


def get_line_item_key(row: dict) -> str:
    return f"{row['invoice'] or ''}_{row['stockcode'] or ''}"


def _to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def create_core_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return create_df(
        spark, [{KEY_COLUMN: get_line_item_key(row)} | row for row in rows], CORE_SCHEMA
    )


def _add_lineage(rows: list[dict]) -> list[dict]:
    return [
        {"source_file": "a.csv", "source_row": n} | row for n, row in enumerate(rows, 1)
    ]


def create_staging_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return create_df(spark, _add_lineage(rows), STAGING_SCHEMA)


def create_raw_df(spark: SparkSession, overrides: list[dict]) -> DataFrame:
    """Create a raw DataFrame with one row per override dict, merged onto valid defaults."""
    defaults = {name: str(value) for name, value in make_line_item().items()}
    return create_df(
        spark, _add_lineage([defaults | fields for fields in overrides]), RAW_SCHEMA
    )


def write_dataset(folder: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            get_table_path(str(folder), name),
        )
    return str(folder)


def read_dataset(dataset: str, name: str) -> list[dict]:
    return pq.read_table(get_table_path(dataset, name)).to_pylist()


_EDGE_CASE_TEXTS = [
    None,
    None,
    "Unknown",
    "Unknown",
    "unknown",
    "",
    " ",
    "NA",
    "é",
    "e\u0301",
    "🎁",
    "\uff5e",
]
_PRODUCT_NAMES = [
    "MUG",
    "MUG ",
    "MUGS",
    "JUG",
    "mug",
    '7" PAN, STEEL',
    "S\\M",
    "A\nB",
    "A\r\nB",
    "🎁 BOX",
    "BOX",
]
_EDGE_CASE_NUMBERS = [
    "",
    "NA",
    " 2 ",
    "3.9",
    "-3.9",
    "1e3",
    "2.675",
    ".75",
    "4.",
    "1,200",
    "2d",
    "-0.00004",
]
_FATAL_NUMBERS = [None, "inf", " -Infinity", "4000000000", "1e12"]
_EDGE_CASE_DATES = [
    "",
    "null",
    "3/2/2024 8:26",
    " 2024-02-29 ",
    "2024-03-01T23:30-02:00",
    "12/1/2023",
]
_FATAL_DATES = [None, "pending", "2023-02-29", "25/12/2023", " NA "]
_REGIONAL_DATES = {
    "_é.csv": "25.12.2023 1:05 pm",
    "10:30.csv": "1/2/68",
    "no.csv": "31-Feb-2024",
}


def _generate_edge_case_line_item(rng: random.Random) -> dict:
    def sample_text(common_values: list[str]) -> str | None:
        return rng.choice(_EDGE_CASE_TEXTS if rng.random() < 0.15 else common_values)

    day = parse_utc("2023-01-01") + timedelta(
        days=rng.randrange(0, 480, rng.choice([1, 7, 60]))
    )
    offsets = [
        timedelta(0),
        timedelta(microseconds=-1),
        timedelta(hours=rng.randrange(24)),
    ]
    product = rng.randrange(rng.choice([3, 40]))
    return make_line_item(
        invoice=sample_text(["A", "A_B", *map(str, range(150))]),
        stockcode=sample_text([f"P{product}"] * 9 + ["C", "B_C", "P1 "]),
        description=sample_text(
            _PRODUCT_NAMES
            if product < 5
            else [f"ITEM {product // 2}", f"ITEM {product // 3}"]
        ),
        quantity=rng.choice(
            [1, 1, 1, 2, 2, 3, 12, 0, -1, -2] * 20 + [2**31 - 1, -(2**31)]
        ),
        invoicedate=day + rng.choice(offsets) if rng.random() < 0.95 else None,
        price=rng.choice(
            ["2.50", "2.50", "2.50", "2.55", "0.50", "12.50", "0", "-1"] * 9
            + ["99999999.99"]
        ),
        customer_id=sample_text(["7"] * 10 + [str(number) for number in range(20)]),
        country=sample_text(["France", "France", "france", "Spain"]),
        desc_low=sample_text(["mug"]),
        category=sample_text(
            ["kitchen", "garden", "unclassified", "Unclassified", "unclassified "]
        ),
        margin=rng.choice(["0.2", "0.2", "0.3333", "0", "-0.0001"]),
        profit=rng.choice(["0.50", "0.51", "0.52", "1.00", "-0.50", "0", "1234.50"]),
    )


def _generate_edge_case_record(rng: random.Random) -> dict:
    record = {
        name: None if value is None else str(value)
        for name, value in _generate_edge_case_line_item(rng).items()
    }
    record["invoicedate"] = rng.choice(
        [record["invoicedate"] or "", rng.choice(_EDGE_CASE_DATES)]
    )
    numeric_column = rng.choice(["quantity", "price", "margin", "profit"])
    record[numeric_column] = rng.choice(_EDGE_CASE_NUMBERS)
    faults = [
        {numeric_column: rng.choice(_FATAL_NUMBERS)},
        {"invoicedate": rng.choice(_FATAL_DATES)},
        {
            "invoice": "🎁" * rng.choice([50, 51]),
            "stockcode": "x" * rng.choice([49, 50]),
        },
    ]
    return record | (rng.choice(faults) if rng.random() < 0.04 else {})


def _generate_edge_case_file(rng: random.Random, name: str) -> dict:
    columns = rng.sample(LINE_COLUMNS, rng.choice([12, 12, 12, 11]))
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    newline = rng.choice(["\n", "\r\n"])
    writer = csv.writer(buffer, quoting=quoting, lineterminator=newline)
    writer.writerow(
        [column.upper().replace("_", " ") for column in columns] + ["Source File"]
    )
    for record in (_generate_edge_case_record(rng) for _ in range(rng.randrange(12))):
        writer.writerow([record[column] for column in columns])
    prefix = rng.choice(["", "", "\ufeff", "\n"])
    suffix = rng.choice([""] * 9 + ["\n", '"open', "," * 13])
    arrived_at = parse_utc("2024-07-01") + timedelta(days=rng.randrange(0, 30, 5))
    return {
        "file_name": name,
        "arrived_at": arrived_at,
        "csv_text": prefix + buffer.getvalue() + suffix,
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate small tables with nulls, ties, duplicates, key collisions and extreme values."""
    rng = random.Random(seed)
    core = {
        get_line_item_key(row): row
        for row in (_generate_edge_case_line_item(rng) for _ in range(1500))
    }

    staged = [_generate_edge_case_line_item(rng) for _ in range(400)] + rng.sample(
        list(core.values()), 30
    )
    source_files = ["a.csv", "B.csv", "🎁.csv", "\uff5e.csv"]
    staged = _add_lineage(
        [row | {"source_file": rng.choice(source_files)} for row in staged]
    )
    raw = _add_lineage(
        [
            _generate_edge_case_record(rng) | {"source_file": f"{n // 10}.csv"}
            for n in range(500)
        ]
    )

    names = [f"{n}.csv" for n in range(30)] + [
        "a+b (1)%20.csv",
        ".x.csv",
        "X.CSV",
        "old/x.csv",
    ]
    drop_files = [_generate_edge_case_file(rng, name) for name in names]
    extra_files = {
        "copy.csv": drop_files[0]["csv_text"],
        "zero.csv": "",
        "blank.csv": "\ufeff\r\n\n",
    }
    drop_files += [
        drop_files[1] | {"file_name": name, "csv_text": text}
        for name, text in extra_files.items()
    ]
    return {
        "core_lines": [{KEY_COLUMN: key} | row for key, row in core.items()],
        "staging_lines": staged + staged[:40],
        "raw_lines": raw,
        "drop_files": drop_files,
        "drop_updates": [
            _generate_edge_case_file(rng, name)
            for name in [*names[20:], "new.csv", "zero.csv"]
        ],
        "regional_files": drop_files
        + [
            drop_files[1]
            | {"file_name": name, "csv_text": make_csv(f"R_{n}", "R_0", date=date)}
            for n, (name, date) in enumerate(_REGIONAL_DATES.items())
        ],
    }
