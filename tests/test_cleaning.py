import random
from decimal import Decimal

from pyspark.sql.functions import col

from tests import plain_load
from tests.comparing import assert_records, assert_rows, collect_rows
from tests.samples import parse_utc, create_raw_df, read_dataset
from tillhouse.functions.dates import DATE_FORMATS, parse_with_all_formats
from tillhouse.functions.fields import exceeds_scale
from tillhouse.operators.cleaning import clean_lines, fatal_values, reject_bad_files
from tillhouse.operators.columns import conform_columns
from tillhouse.schema import LINE_COLUMNS, LINE_SCHEMA, NUMERIC_COLUMNS, STAGING_SCHEMA
from tillhouse.session import settings
from tillhouse.sources.datasets import raw_lines

FATAL = "fatal"


def assert_cleaned_values(spark, column, cases):
    cleaned_df = clean_lines(create_raw_df(spark, [{column: text} for text in cases]))
    results = collect_rows(cleaned_df.orderBy("source_row").select(column, "fatal"))
    assert {
        text: FATAL if fatal else value for text, (value, fatal) in zip(cases, results)
    } == cases


def test_truncates_quantities_toward_zero(spark):
    cases = {
        **{
            "3.9": 3,
            "-3.9": -3,
            "1e3": 1000,
            "+3": 3,
            " 2 ": 2,
            "4.": 4,
            ".75": 0,
            "007": 7,
        },
        **{"2147483647.9": 2**31 - 1, "-2147483648.9": -(2**31), "2." + "9" * 60: 2},
        **dict.fromkeys(
            ["", "NA", " NA ", "abc", "1d", "1,000", "$5", "0x10", "1\n", "٣", "1e"], 0
        ),
        **dict.fromkeys(["0e999999999999", "1e-999999999999", "-0.9", "."], 0),
        **dict.fromkeys(
            [None, "inf", " -INFINITY ", "2147483648", "1e10", "1e999999999999"], FATAL
        ),
    }
    assert_cleaned_values(spark, "quantity", cases)
    with settings(spark, {"spark.sql.ansi.enabled": False}):
        assert_cleaned_values(spark, "quantity", cases)


def test_decimals_round_half_away_from_zero(spark):
    rounded = {
        "2.675": "2.68",
        "-2.675": "-2.68",
        "2.5E-1": "0.25",
        "0.004" + "9" * 60: "0",
    }
    rounded |= {
        "99999999.994": "99999999.99",
        "0" * 60 + "1": "1",
        "35%": "0",
        "5e-3": "0.01",
    }
    cases = {text: Decimal(value) for text, value in rounded.items()}
    assert_cleaned_values(
        spark, "price", cases | dict.fromkeys(["99999999.995", "9" * 60, "+inf"], FATAL)
    )
    assert_cleaned_values(
        spark, "margin", {"0.33335": Decimal("0.3334"), "1000000": FATAL}
    )


def test_parses_dates_as_utc_timestamps(spark):
    timestamps = {
        "2024-03-01": "2024-03-01",
        " 2024-03-01 09:05 ": "2024-03-01 09:05",
        "2024-03-01T09:05Z": "2024-03-01 09:05",
        "2024-03-01T23:30-02:00": "2024-03-02 01:30",
        "2024-03-01 09:05:07.123456+05:30": "2024-03-01 03:35:07.123456",
        "2024-03-10 02:30:00.5": "2024-03-10 02:30:00.500",
        "2/29/2024": "2024-02-29",
        "12/1/2010 8:26": "2010-12-01 08:26",
        "01/02/2024 08:26:09": "2024-01-02 08:26:09",
    }
    invalid = [
        None,
        " ",
        "2023-02-29",
        "13/1/2024",
        "2024-3-1",
        "2024",
        "2024-03-01 24:00",
        "now",
    ]
    invalid += [
        "2024-03-01Z",
        "2024-03-01 09:05:07.1234567",
        "0000-01-01",
        "1/2/24",
        "2024-03-01\n",
    ]
    cases = {text: parse_utc(timestamp) for text, timestamp in timestamps.items()}
    assert_cleaned_values(
        spark,
        "invoicedate",
        cases | {"": None, "#N/A": None} | dict.fromkeys(invalid, FATAL),
    )


def test_fills_missing_text_and_preserves_other_values(spark):
    unchanged = {text: text for text in ["007", " NA", "na", "🎁" * 50, None]}
    assert_cleaned_values(
        spark, "invoice", unchanged | {"": "Unknown", "NA": "Unknown", "x" * 51: FATAL}
    )


def test_fill_value_is_configurable(spark):
    assert (
        clean_lines(create_raw_df(spark, [{"country": ""}]), fill="nan").first().country
        == "nan"
    )


def test_cleaning_matches_reference(spark, dataset):
    cleaned = map(plain_load.clean, read_dataset(dataset, "raw_lines"))
    expected = [row | {"fatal": fatal} for row, fatal in cleaned]
    assert_records(clean_lines(raw_lines(spark, dataset)), expected)


def test_numeric_parsing_matches_reference_on_random_input(spark):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("00459991..e-+ ", k=rng.randrange(1, 13)))
        for _ in range(3000)
    ]
    raw_df = create_raw_df(
        spark, [dict.fromkeys(NUMERIC_COLUMNS, text) for text in texts]
    )
    expected = [
        [plain_load.clean_number(text, name) for name in NUMERIC_COLUMNS]
        for text in texts
    ]
    assert_rows(clean_lines(raw_df).select(*NUMERIC_COLUMNS), expected)


def test_detects_values_exceeding_decimal_scale(spark):
    cases = {
        "3.000": False,
        "3.001": True,
        "100e-4": False,
        "1e-40": True,
        "0e-9": False,
        "1.2345e2": False,
    }
    numbers_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(numbers_df.select("text", exceeds_scale(col("text"), 2)).collect())
        == cases
    )


def test_reports_each_fatal_value_with_reason(spark):
    record = {
        "quantity": None,
        "invoicedate": "soon",
        "price": "inf",
        "margin": "1e6",
        "profit": "?",
    }
    record |= {"invoice": "", "stockcode": "x" * 93}
    assert_rows(
        fatal_values(create_raw_df(spark, [{}, record])).drop("source_file"),
        [
            (2, "quantity", None, "absent"),
            (2, "invoicedate", "soon", "bad_date"),
            (2, "price", "inf", "infinite"),
            (2, "margin", "1e6", "overflow"),
            (2, "stockcode", "x" * 93, "too_long"),
            (2, "line_item_id", "Unknown_" + "x" * 93, "too_long"),
        ],
    )


def test_conform_columns_drops_extra_and_adds_missing_columns(spark):
    df = spark.createDataFrame([(7, 2, "9")], "till int, quantity long, invoice string")
    conformed_df = conform_columns(df, LINE_SCHEMA)
    assert conformed_df.schema.simpleString() == LINE_SCHEMA.simpleString()
    assert_records(
        conformed_df, [dict.fromkeys(LINE_COLUMNS) | {"invoice": "9", "quantity": 2}]
    )


DATES_BY_FILE = {
    "proven": ["25/12/2023 9:30", "1/12/2023", "", "2023-12-02"],
    "tight": ["1/7/2024", "2/7/2024", "3/7/2024"],
    "american": ["7/1/2024", "7/2/2024"],
    "single": ["3/4/2024"],
    "symmetric": ["4/4/2024"],
    "dotted": ["31.1.2024 23:59:59", "pending"],
    "iso": ["2024-01-01"],
    "mixed": ["13/1/2024", "14/1/2024", "1/15/2024"],
    "undated": ["NA", None],
}


def create_raw_dates_df(spark):
    records = [
        {"source_file": f, "invoicedate": d}
        for f, dates in DATES_BY_FILE.items()
        for d in dates
    ]
    return create_raw_df(spark, records)


def test_truncates_high_precision_quantities_in_scientific_notation(spark):
    nines = "9" * 40
    cases = {
        f"9.{nines}e-1": 0,
        f"-{nines}e-39": -9,
        f"1.{nines}E2": 199,
        "0e999999999": 0,
    }
    assert_cleaned_values(
        spark, "quantity", cases | {"+.5e1": 5, "-0.5": 0, "21474836.48e2": FATAL}
    )


def test_date_parsing_matches_reference_for_all_formats(spark):
    days = [
        "12/1/10",
        "1/2/69",
        "31/1/68",
        "13/1/2010",
        "1.2.2024",
        "2-29-2023",
        "2024/2/29",
    ]
    days += [
        "01-Dec-2010",
        "1-dEC-2010",
        "1-Dez-2010",
        "20101201",
        "20101301",
        "2010121",
        "1x2x2024",
    ]
    times = [
        "",
        " 8:26",
        " 8:26 AM",
        " 12:05 am",
        " 12:05:09 PM",
        " 13:00 PM",
        " 0:30 AM",
        " 24:00",
    ]
    texts = [f" {day}{time} " for day in days for time in times]
    parsed_df = spark.createDataFrame(texts, "string").select(
        "value", parse_with_all_formats(col("value"))
    )
    expected = {
        text: tuple(plain_load.parse_date(text, f) for f in DATE_FORMATS)
        for text in texts
    }
    assert dict(collect_rows(parsed_df)) == expected
