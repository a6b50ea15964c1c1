"""Helpers for building small synthetic text corpora."""

import random

import pyarrow as pa

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "su",
    "ta",
    "ré",
    "ßo",
    "vu",
    "Zi",
    "do",
    "pe",
    "語",
    "ri",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "Two words",
    "\x00nul\x00",
    "a b c É é 😀",
]


def words(seed, count):
    """Generate seeded random words with few duplicates."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 5))) for _ in range(count)]


def generate_text(seed, count):
    return " ".join(words(seed, count))


def create_docs_df(spark, rows, partitions=3):
    """Create a documents DataFrame from (doc_id, text) pairs."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def to_binary_array(texts):
    return pa.array([(text or "").encode() for text in texts], pa.binary())


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}
