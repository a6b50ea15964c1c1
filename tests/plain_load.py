"""Unoptimized pure-Python reference implementation of the load rules, used as a test oracle."""

import re
from contextlib import suppress
from datetime import UTC, datetime
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

from tests.samples import get_line_item_key
from tillhouse.functions.dates import DATE_FORMATS, ISO_FORMAT
from tillhouse.schema import (
    KEY_COLUMN,
    LENGTH_LIMITS,
    LINE_COLUMNS,
    MISSING_TOKENS,
    REQUIRED_COLUMNS,
    TEXT_COLUMNS,
)

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_ISO_PATTERN = r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?(Z|[+-]\d\d:\d\d)?)?"
_MONTH_FIRST_PATTERN = r"(\d\d?)/(\d\d?)/(\d{4})(?: (\d\d?):(\d\d)(?::(\d\d))?)?"
_TIME_PATTERN = r"( \d\d?:\d\d(:\d\d)?( [AP]M)?)?"
_DATE_PARTS = {
    "yyyy": (r"\d{4}", "%Y"),
    "yy": (r"\d\d", "%y"),
    "MMM": ("[a-z]{3}", "%b"),
    "MM": (r"\d\d", "%m"),
    "M": (r"\d\d?", "%m"),
    "dd": (r"\d\d", "%d"),
    "d": (r"\d\d?", "%d"),
}


def is_input_file(name: str) -> bool:
    return name.endswith(".csv") and "/" not in name and name[0] != "."


def parse_csv(text: str) -> tuple[list[list[str]], bool]:
    """Return the parsed records and whether the text ends inside a quoted field."""
    text = text.removeprefix("\ufeff") + "\n"
    records = []
    fields = [""]
    state = "start"
    is_blank_line = True
    for index, character in enumerate(text):
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif text[index : index + 2] == "\r\n":
            continue
        elif character == "\n":
            records += [] if is_blank_line else [fields]
            fields, state, is_blank_line = [""], "start", True
            continue
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        else:
            fields[-1] += character
            state = "bare"
        is_blank_line = False
    if state == "quoted":
        records.append([*fields[:-1], fields[-1][:-1]])
    return records, state == "quoted"


def parse_header(text: str) -> list[str] | None:
    records, _ = parse_csv(text)
    return [name.lower().replace(" ", "_") for name in records[0]] if records else None


def scan_file(name: str, text: str) -> tuple[str, list[dict]]:
    """Validate only the file's structure and return its status and, if valid, its raw rows."""
    header = parse_header(text)
    if header is None:
        return "empty", []
    records, unclosed = parse_csv(text)
    if not set(REQUIRED_COLUMNS) <= set(
        header[:-1] if unclosed and len(records) == 1 else header
    ):
        return "missing_column", []
    if unclosed or any(len(record) > len(header) for record in records):
        return "malformed", []
    padded = [record + [""] * len(header) for record in records[1:]]
    return "loaded", [
        {"source_file": name, "source_row": row_number}
        | {c: record[header.index(c)] if c in header else None for c in LINE_COLUMNS}
        for row_number, record in enumerate(padded, 1)
    ]


def clean_number(text: str | None, column: str) -> Decimal | int | None:
    if text is None or re.fullmatch("[+-]?inf(inity)?", text.strip(" ").lower()):
        return None
    value = (
        Decimal(text) if re.fullmatch(_NUMBER_PATTERN, text.strip(" ")) else Decimal(0)
    )
    if value.copy_abs() > 10**12:
        return None
    if column == "quantity":
        truncated = int(value.to_integral_value(ROUND_DOWN))
        return truncated if -(2**31) <= truncated < 2**31 else None
    scale = 4 if column == "margin" else 2
    rounded = value.quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
    return rounded if abs(rounded) < 10 ** (10 - scale) else None


def clean_date(text: str | None) -> datetime | None:
    text = (text or "").strip(" ")
    try:
        if re.fullmatch(_ISO_PATTERN, text, re.ASCII):
            timestamp = datetime.fromisoformat(text)
            return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
        if match := re.fullmatch(_MONTH_FIRST_PATTERN, text, re.ASCII):
            month, day, year, *time = (int(part or 0) for part in match.groups())
            return datetime(year, month, day, *time, tzinfo=UTC)
    except ValueError:
        pass
    return None


def parse_date(text: str, date_format: str) -> datetime | None:
    """Parse a timestamp with a candidate date format, returning None on failure."""
    text = text.strip(" ")
    if date_format == ISO_FORMAT:
        return clean_date(text) if re.fullmatch(_ISO_PATTERN, text, re.ASCII) else None
    pattern, directives = (
        re.sub("y+|M+|d+", lambda match: _DATE_PARTS[match[0]][i], date_format)
        for i in (0, 1)
    )
    if re.fullmatch(
        pattern.replace(".", "[.]") + _TIME_PATTERN, text, re.ASCII | re.IGNORECASE
    ):
        for time_format in ("", " %H:%M", " %H:%M:%S", " %I:%M %p", " %I:%M:%S %p"):
            with suppress(ValueError):
                return datetime.strptime(text, directives + time_format).replace(
                    tzinfo=UTC
                )
    return None


def recover_rejected_file(name: str, text: str) -> list[dict]:
    """Return a rejected file's cleaned rows if a candidate date format makes it loadable."""
    raw = scan_file(name, text)[1] if stage_file(name, text)[0] == "fatal_value" else []
    dates = {row["invoicedate"] for row in raw} - set(MISSING_TOKENS)
    for date_format in (ISO_FORMAT, *DATE_FORMATS):
        if all(parse_date(date, date_format) for date in dates):
            iso = {date: parse_date(date, date_format).isoformat() for date in dates}
            cleaned = [
                clean(row | {"invoicedate": iso.get(row["invoicedate"], "")})
                for row in raw
            ]
            return (
                []
                if any(fatal for _, fatal in cleaned)
                else [row for row, _ in cleaned]
            )
    return []


def clean(raw: dict) -> tuple[dict, bool]:
    """Return the cleaned, typed row and whether it contains a fatal value."""
    row = raw | {
        name: "Unknown" for name in TEXT_COLUMNS if raw[name] in MISSING_TOKENS
    }
    numbers = {
        n: clean_number(raw[n], n) for n in REQUIRED_COLUMNS if n != "invoicedate"
    }
    row |= numbers | {"invoicedate": clean_date(raw["invoicedate"])}
    bad_date = row["invoicedate"] is None and raw["invoicedate"] not in MISSING_TOKENS
    keyed_row = row | {KEY_COLUMN: get_line_item_key(row)}
    too_long = any(
        len(keyed_row[name] or "") > limit for name, limit in LENGTH_LIMITS.items()
    )
    return row, bad_date or too_long or None in numbers.values()


def stage_file(name: str, text: str) -> tuple[str, list[dict]]:
    """Return the file's load status and, if loadable, its cleaned rows."""
    status, raw = scan_file(name, text)
    cleaned = [clean(row) for row in raw]
    if any(fatal for _, fatal in cleaned):
        return "fatal_value", []
    return status, [row for row, _ in cleaned]


def list_input_files(files: list[dict]) -> list[dict]:
    return sorted(
        (f for f in files if is_input_file(f["file_name"])),
        key=lambda f: f["file_name"],
    )


def get_staged_rows(files: list[dict]) -> list[dict]:
    """Return cleaned rows from loadable files with their arrival times, ordered by file name."""
    return [
        row | {"arrived_at": file["arrived_at"]}
        for file in list_input_files(files)
        for row in stage_file(file["file_name"], file["csv_text"])[1]
    ]


def get_new_rows(rows: list[dict], core_rows: list[dict]) -> list[dict]:
    """Deduplicate `rows` by key, keeping the first, and exclude keys already in `core_rows`."""
    existing_keys = {row[KEY_COLUMN] for row in core_rows}
    first_by_key = {}
    for row in rows:
        first_by_key.setdefault(get_line_item_key(row), row)
    return [
        row | {KEY_COLUMN: key}
        for key, row in first_by_key.items()
        if key not in existing_keys
    ]
