import json
import uuid

import pytest

from tests.samples import parse_utc, create_core_df, drop, make_csv, make_line_item
from tillhouse import cli
from tillhouse.catalog import CHECKS


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_db_load_and_refresh(run, folder, tmp_path, monkeypatch, capsys):
    drop(folder, "a.csv", make_csv("1_A", "2_A"))
    monkeypatch.delenv("POSTGRES_USER", raising=False)
    with pytest.raises(SystemExit, match="1"):
        run("db-load", folder)
    assert "POSTGRES_USER" in capsys.readouterr().err

    # Dummy credentials for an embedded database.
    monkeypatch.setenv("POSTGRES_USER", "app")
    monkeypatch.setenv("POSTGRES_PASSWORD", "not-a-real-password")
    monkeypatch.setenv("JDBC_URL", f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    assert json.loads(run("db-load", folder)) == {"rows_inserted": 2}
    assert "5.00" in run("db-refresh", tmp_path / "reports")


@pytest.mark.parametrize("check", CHECKS)
def test_each_folder_check_returns_rows(run, folder, tmp_path, check):
    for name in ("a.csv", "copy.csv"):
        drop(folder, name, make_csv("1_A"))
    drop(folder, "day_first.csv", make_csv("2_A", date="25/12/2023"))
    assert (
        json.loads(run("check", check, folder, "--output", tmp_path / "found"))["rows"]
        > 0
    )


def test_cursor_pagination(spark, run, warehouse):
    dates = {
        "undated": None,
        "new": parse_utc("2024-11-03 06:30"),
        "old": parse_utc("2024-11-03 05:30"),
    }
    rows = [
        make_line_item(stockcode=code, invoicedate=date) for code, date in dates.items()
    ]
    warehouse.core.append(create_core_df(spark, rows))
    cursor = ""
    for code in dates:
        output = run("page", warehouse.location, "--rows", 1, f"--after={cursor}")
        cursor = json.loads(output.splitlines()[-1])["after"]
        assert cursor.endswith(f":1001_{code}")
    assert '{"after": null}' in run("page", warehouse.location, f"--after={cursor}")
