import os
from collections import Counter
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, udf

from tests import plain_load
from tests.comparing import assert_records, assert_rows, collect_rows
from tests.samples import (
    parse_utc,
    drop,
    make_csv,
    make_line_item,
    read_dataset,
    corrupt_checksum,
    create_staging_df,
)
from tillhouse.operators.screening import CleaningOptions
from tillhouse.plans import load, promotion
from tillhouse.plans.polling import poll_folder
from tillhouse.plans.publishing import load_and_publish
from tillhouse.sources.warehouse import Warehouse

# Synthetic exports with a duplicate key, quoting, invalid numbers, blanks, a return and a bad date.
CSV_FILES = {
    "a.csv": (
        "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Country,Category,Margin,Profit\n"
        "1001,A1,RED MUG,2,2024-03-01 09:00:00,2.50,France,kitchen,0.2,1.00\n"
        "1001,A1,RED MUG,9,2024-03-01 09:00:00,2.50,France,kitchen,0.2,4.50\n"
        '1001,B2,"7"" PAN, STEEL",3.9,2024-03-01 09:00:00,2.675,France,kitchen,0.3,2.41\n'
        "1002,C3,,abc,2024-03-04 23:59:59,4.00,NA,unclassified,bad,\n"
        "C1003,A1,RED MUG,-1,2024-03-04 10:00:00,2.50,Spain,kitchen,0.2,-0.50\n"
        "1004,D4,LAMP,1,,10.00,Spain,Unclassified,0.5,5.00\n"
    ),
    "b.csv": (
        "StockCode,Invoice,Price,Quantity,InvoiceDate,Margin,Profit,Till\n"
        "A1,1001,99.00,1,3/2/2024 8:26,0.9,89.10,7\n"
        "E5,1005,1.00,4,3/2/2024 8:30,0.3,1.20,7\n"
    ),
    "c.csv": make_csv("1006_F6") + "1007,F6,1,not a date,1.00,0.1,0.10\n",
}


class SimulatedCrash(Exception):
    """Simulates the process being killed."""


def run(warehouse, folder, **options):
    return load.run_load(warehouse.spark, str(folder), warehouse.location, **options)


def test_load_and_publish_end_to_end(spark, folder, tmp_path):
    for name, text in CSV_FILES.items():
        drop(folder, name, text)
    panels_df = load_and_publish(spark, str(folder), str(tmp_path / "new"))

    def format_panel(name, *columns):
        df = (
            panels_df.filter(panels_df.panel == name)
            .orderBy("position")
            .select(*columns)
        )
        return [" ".join(map(str, row)) for row in collect_rows(df)]

    assert format_panel("kpi", "revenue", "profit", "orders", "avg_margin") == [
        "24.54 9.11 5 0.25"
    ]
    assert format_panel("daily", "label", "revenue", "profit") == [
        "2024-03-01 13.04 3.41",
        "2024-03-02 4.00 1.20",
        "2024-03-03 0.00 0.00",
        "2024-03-04 -2.50 -0.50",
    ]
    assert format_panel("products", "label", "quantity") == [
        '7" PAN, STEEL 3',
        "LAMP 1",
        "RED MUG 1",
        "Unknown 0",
    ]
    assert format_panel("countries", "label", "profit") == [
        "Spain 4.50",
        "France 3.41",
        "Unknown 0.00",
    ]
    assert format_panel("categories", "label", "revenue") == [
        "kitchen 10.54",
        "Unclassified 10.00",
    ]


@pytest.mark.usefixtures("at_both_sizes")
def test_load_and_audit_match_python_reference(warehouse, folder, dataset):
    files = read_dataset(dataset, "drop_files")
    core_rows = read_dataset(dataset, "core_lines")
    for file in files:
        drop(folder, file["file_name"], file["csv_text"])
    warehouse.core.adopt(f"{dataset}/core_lines.parquet")
    run(warehouse, folder)

    new_rows = plain_load.get_new_rows(plain_load.get_staged_rows(files), core_rows)
    assert_records(warehouse.core.read(), core_rows + new_rows)
    inserted_counts = Counter(row["source_file"] for row in new_rows)
    staged = {
        f["file_name"]: plain_load.stage_file("", f["csv_text"])
        for f in plain_load.list_input_files(files)
    }
    assert_rows(
        warehouse.audit.read().select(
            "source_file", "status", "rows_staged", "rows_inserted"
        ),
        [
            (name, status, len(rows), inserted_counts[name])
            for name, (status, rows) in staged.items()
        ],
    )


def test_task_retries_do_not_double_count_rows(spark, warehouse):
    @udf("string")
    def fail_first_attempt(row_id):
        if row_id % 500 == 499 and TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")
        return str(row_id // 2)

    lines_df = spark.range(2000, numPartitions=4).select(
        fail_first_attempt("id"), lit("a.csv"), "id"
    )
    assert (
        warehouse.staging.append(lines_df.toDF("invoice", "source_file", "source_row"))
        == 2000
    )
    assert warehouse.staging.read().count() == 2000
    assert promotion.promote(warehouse).row_count == 1000


def test_day_first_files_load_when_dates_are_inferred(warehouse, folder):
    drop(folder, "a.csv", make_csv("1_A", date="25/12/2023 9:30"))
    assert run(warehouse, folder).files_rejected == 1
    assert (
        run(warehouse, folder, options=CleaningOptions(infer_dates=True)).files_rejected
        == 0
    )
    assert_rows(
        warehouse.core.read().select("invoicedate"), [[parse_utc("2023-12-25 09:30")]]
    )


def test_polling_reloads_modified_file_with_unchanged_mtime(spark, warehouse, folder):
    (folder / "a.csv").write_text(make_csv("1_A"))
    mtime_ns = (folder / "a.csv").stat().st_mtime_ns
    polls = poll_folder(spark, str(folder), warehouse.location, pause_seconds=0)
    next(polls)
    (folder / "a.csv").write_text(make_csv("2_A"))
    os.utime(folder / "a.csv", ns=(mtime_ns, mtime_ns))
    assert next(polls).rows_inserted == 1


def test_read_folder_logs_every_rejected_file(spark, folder, caplog):
    for i in range(25):
        drop(folder, f"{i}.csv", make_csv("1_A", date="soon"))
    assert load.read_folder(spark, str(folder)).isEmpty()
    assert all(f"Rejected {i}.csv: fatal_value" in caplog.text for i in range(25))


def test_scan_folder_raises_on_unreadable_file(spark, folder):
    drop(folder, "a.csv", make_csv("1_A"))
    corrupt_checksum(folder, "a.csv")
    with pytest.raises(Exception, match=r"FAILED_READ_FILE.*a\.csv"):
        load.scan_folder(spark, str(folder))


def test_insert_rechecks_keys_after_concurrent_write(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.location)
    warehouse.staging.append(
        create_staging_df(spark, [make_line_item(), make_line_item(stockcode="B")])
    )
    original_draft = warehouse.core.draft

    def draft_after_concurrent_write(rows):
        if not other_writer.core.snapshot().parts:
            promotion.insert_if_absent(
                other_writer.core, create_staging_df(spark, [make_line_item(price="9")])
            )
            other_writer.staging.append(
                create_staging_df(spark, [make_line_item(stockcode="C")])
            )
        return original_draft(rows)

    with mock.patch.object(warehouse.core, "draft", draft_after_concurrent_write):
        assert promotion.promote(warehouse).row_count == 1
    assert_rows(
        warehouse.core.read().select("stockcode", "price"),
        [("A", 9), ("B", Decimal("2.5"))],
    )
    assert_rows(warehouse.staging.read().select("stockcode"), [["C"]])
