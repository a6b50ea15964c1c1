import random
from collections import Counter, defaultdict
from datetime import UTC

import pytest

from tests import plain_load
from tests.comparing import assert_records, assert_rows
from tests.samples import create_core_df, make_csv, make_line_item, read_dataset
from tillhouse.plans.load import preview_folder, scan_folder
from tillhouse.queries import intake
from tillhouse.schema import LINE_COLUMNS, REQUIRED_COLUMNS
from tillhouse.session import settings
from tillhouse.sources import filesystem
from tillhouse.sources.csv_export import export_csv
from tillhouse.sources.drop_folder import WHOLE_FILE_LIMIT_KEY, list_files


@pytest.fixture(params=["whole", "in_blocks"])
def reading(request, spark):
    """Read files whole, or in blocks so small that most records cross a block boundary."""
    small_block_conf = {
        WHOLE_FILE_LIMIT_KEY: 0,
        "spark.sql.files.maxPartitionBytes": 64,
        "spark.sql.files.maxPartitionNum": 8,
    }
    with settings(spark, small_block_conf if request.param == "in_blocks" else {}):
        yield


def test_lists_only_visible_top_level_csv_files(spark, folder, monkeypatch):
    monkeypatch.setattr(filesystem, "_PAGE_SIZE", 4)
    (folder / "day=1").mkdir()
    (folder / "folder.csv").mkdir()
    expected_names = [
        "_x.csv",
        "a+b c.csv",
        "b%20(1).csv",
        "c[1]{2}*.csv",
        "d%.csv",
        "é+% 10:30.csv",
    ]
    for name in [
        *expected_names,
        "X.CSV",
        ".x.csv",
        "x.csv.tmp",
        "day=1/x.csv",
        "folder.csv/x.csv",
    ]:
        (folder / name).write_text(make_csv("1_A"))
    assert (
        sorted(file.name for file in list_files(spark, str(folder))) == expected_names
    )
    assert_rows(
        scan_folder(spark, str(folder)).select("source_file"),
        [[name] for name in expected_names],
    )


@pytest.mark.usefixtures("reading")
def test_maps_fields_to_columns_by_file_header(spark, folder):
    (folder / "a.csv").write_bytes(
        "\ufeff\r\n"
        '"Profit",MARGIN,price,InvoiceDate,Quantity,Customer ID,Description,Price,Source File\r\n'
        '1,2,3,4,007,NA,"7"" PAN,\r\n\r\nSTEEL\\",ignored,x\r\n'
        "\r\n"
        '1, 2 ,a"b'.encode()
    )
    defaults = dict.fromkeys(LINE_COLUMNS) | {"source_file": "a.csv", "profit": "1"}
    columns = (
        "source_row",
        "margin",
        "price",
        "invoicedate",
        "quantity",
        "customer_id",
        "description",
    )
    records = [
        (1, "2", "3", "4", "007", "NA", '7" PAN,\r\n\r\nSTEEL\\'),
        (2, " 2 ", 'a"b', *[""] * 4),
    ]
    expected = [defaults | dict(zip(columns, record)) for record in records]
    assert_records(scan_folder(spark, str(folder)), expected)


@pytest.mark.usefixtures("at_both_sizes")
def test_csv_export_round_trip_preserves_text(spark, tmp_path):
    rng = random.Random(4)
    characters = '"",\\\n\r\t #é🎁\ufeff\0a'
    texts = [
        "".join(rng.choices(characters, k=rng.randrange(1, 6))) for _ in range(500)
    ]
    rows = [make_line_item(invoice=text, description=text) for text in texts] + [
        make_line_item(description='",\n' * 50_000)
    ]
    export_csv(create_core_df(spark, rows), str(tmp_path / "out"), rows_per_file=40)
    assert_records(preview_folder(spark, str(tmp_path / "out")), rows)


def test_header_reports_match_python_reference(spark, dataset):
    files_by_header = defaultdict(list)
    raw_name_counts = Counter()
    for file in plain_load.list_input_files(read_dataset(dataset, "drop_files")):
        if header := plain_load.parse_header(file["csv_text"]):
            files_by_header[tuple(header)].append(file["file_name"])
            raw_name_counts.update(set(plain_load.parse_csv(file["csv_text"])[0][0]))

    def build_drift_row(header, files):
        missing = [name for name in LINE_COLUMNS if name not in header]
        missing_required = [name for name in missing if name in REQUIRED_COLUMNS]
        missing_optional = [name for name in missing if name not in REQUIRED_COLUMNS]
        unknown = [name for name in header if name not in LINE_COLUMNS]
        return (
            ",".join(header),
            len(files),
            min(files),
            *map(",".join, (missing_required, missing_optional, unknown)),
        )

    assert_rows(
        intake.header_drift_report(spark, dataset),
        (build_drift_row(*item) for item in files_by_header.items()),
    )
    column_mapping = {name: name.lower().replace(" ", "_") for name in raw_name_counts}
    assert_rows(
        intake.normalize_headers(spark, dataset),
        [
            (name, raw_name_counts[name], column, column in LINE_COLUMNS)
            for name, column in column_mapping.items()
        ],
    )


def test_file_union_and_late_arrival_report_match_python_reference(spark, dataset):
    rows = plain_load.get_staged_rows(read_dataset(dataset, "drop_files"))
    assert_records(intake.union_files(spark, dataset), rows)

    timestamps_by_arrival_day = defaultdict(list)
    for row in rows:
        timestamps_by_arrival_day[row["arrived_at"].date()].append(row["invoicedate"])
    expected = []
    for day, timestamps in timestamps_by_arrival_day.items():
        lags = [(day - ts.astimezone(UTC).date()).days for ts in timestamps if ts]
        late_counts = [sum(lag > days for lag in lags) for days in (1, 7, 30)]
        expected.append(
            (
                day,
                len(timestamps),
                timestamps.count(None),
                *late_counts,
                max(lags, default=None),
            )
        )
    assert_rows(intake.late_arrival_report(spark, dataset), expected)
