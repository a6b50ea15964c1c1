"""Column expressions for parsing CSV text into records and fields.

Spark's CSV reader maps columns by position, accepts unclosed quotes, and cannot distinguish records
with too few fields from those with too many. A load must map each file's columns by its own header
and reject only the malformed files, so it reads raw text and parses it with these expressions.

Fields are separated by commas and records by LF or CRLF. A field that starts with a quote may
contain commas, line breaks and doubled quotes. Quotes elsewhere, and backslashes, are literals.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_PREFIX_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}(?:"|\z))?+'
_FIELD_IN_RECORD_PATTERN = rf"{_QUOTED_PREFIX_PATTERN}[^,]*+"
_FIELD_IN_FILE_PATTERN = rf"{_QUOTED_PREFIX_PATTERN}(?:[^,\r\n]++|\r(?!\n|\z))*+"
_RECORD_PATTERN = (
    rf"(?!\r?\n|\r?\z){_FIELD_IN_FILE_PATTERN}(?:,{_FIELD_IN_FILE_PATTERN})*+"
)

_CLOSED_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'
_TRAILING_CLOSED_FIELDS_PATTERN = rf"(?:,{_CLOSED_FIELD_PATTERN})*+\z"

_SIMPLE_QUOTED_FIELD_PATTERN = r'"([^"]*+)"'

# "a""b" is two adjacent quoted segments. Each yields its text, plus a quote if another follows.
_QUOTED_SEGMENT_PATTERN = r'\G"([^"]*+)(?:"(?=("?))|\z)'

_BYTE_ORDER_MARK = "\ufeff"


def _strip_bom(text: Column) -> Column:
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_records(text: Column) -> Column:
    """Split a file's text into records, dropping line endings, empty lines and any BOM."""
    return regexp_extract_all(_strip_bom(text), lit(_RECORD_PATTERN), 0)


def extract_header(text: Column) -> Column:
    """Return the header record from a file's text, or an empty string if there is none."""
    return regexp_extract(_strip_bom(text), _RECORD_PATTERN, 0)


def has_unclosed_quote(text: Column) -> Column:
    """Check whether text that starts at a record boundary ends inside a quoted field."""
    return text.contains('"') & ~text.rlike(
        rf"\A{_CLOSED_FIELD_PATTERN}{_TRAILING_CLOSED_FIELDS_PATTERN}"
    )


def continues_quoted_field(text: Column) -> Column:
    """Check whether text that starts inside a quoted field also ends inside one."""
    return ~text.contains('"') | ~text.rlike(
        rf'\A{_QUOTED_TEXT_PATTERN}"[^,]*+{_TRAILING_CLOSED_FIELDS_PATTERN}'
    )


def split_fields(record: Column) -> Column:
    """Split a record into field values, with fast paths for unquoted and fully quoted records."""
    fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_IN_RECORD_PATTERN})"), 1
    )
    all_quoted = record.rlike(
        rf"\A{_SIMPLE_QUOTED_FIELD_PATTERN}(?:,{_SIMPLE_QUOTED_FIELD_PATTERN})*+\z"
    )
    return (
        when(~record.contains('"'), split(record, ","))
        .when(
            all_quoted, regexp_extract_all(record, lit(_SIMPLE_QUOTED_FIELD_PATTERN), 1)
        )
        .otherwise(transform(fields, _unquote))
    )


def _unquote(field: Column) -> Column:
    """Unquote a field and unescape doubled quotes, preserving text after the closing quote."""
    unquoted = regexp_replace(field, _QUOTED_SEGMENT_PATTERN, "$1$2")
    return when(field.startswith('"'), unquoted).otherwise(field)


def normalize_header(name: Column) -> Column:
    """Lowercase a header name and replace each space with "_", without trimming."""
    return replace(lower(name), lit(" "), lit("_"))


def parse_header_names(record: Column) -> Column:
    """Return the normalized column names of a header record, in file order."""
    return transform(split_fields(record), normalize_header)
