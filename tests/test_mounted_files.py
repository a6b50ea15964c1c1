"""Tests for loading files that Spark cannot read directly because of their names."""

from collections import Counter

from pyspark.sql import DataFrameReader

from tests.comparing import assert_rows
from tests.samples import drop, make_csv
from tillhouse.plans.load import folder_records
from tillhouse.sources import drop_folder


def test_each_file_uses_a_separate_mount_table(spark, folder, monkeypatch):
    def spy_load(reader, paths, **options):
        scans.append(
            Counter(key.partition(".link.")[0] for key in options if ".link." in key)
        )
        return original_load(reader, paths, **options)

    scans, original_load = [], DataFrameReader.load
    monkeypatch.setattr(DataFrameReader, "load", spy_load)
    monkeypatch.setattr(drop_folder, "_MOUNTS_PER_SCAN", 3)
    names = ["_a.csv", "_b.csv", "10:30.csv", "11:30.csv", "_12:30.csv"]
    for name in names:
        drop(folder, name, make_csv("1_A"))
    records_df = folder_records(spark, str(folder)).select("source_file", "source_row")
    assert_rows(records_df, [(name, row) for name in names for row in (0, 1)])
    assert [list(links_per_table.values()) for links_per_table in scans] == [
        [1, 1, 1],
        [1, 1],
    ]
