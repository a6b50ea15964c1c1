"""Every operator must handle empty tables, nulls, duplicate rows and column name collisions."""

import pytest
from pyspark.sql.functions import col, expr, lit, when

from tests.llm.corpora import create_docs_df, generate_text
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.lattice import Pieces
from tillhouse.llm.lm_scoring import score_documents
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.passage_dedup import remove_repeated_passages
from tillhouse.llm.quality_classifier import fit_quality_model, score_quality
from tillhouse.llm.quality_rules import apply_quality_rules
from tillhouse.llm.queries import BYTE_TOKENIZER, get_tokenizer_path
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.simhash import simhash_groups
from tillhouse.llm.suffix_dedup import remove_repeated_bytes
from tillhouse.llm.toxicity import fit_toxicity_model, score_toxicity

# Column names that the operators use internally, plus some that require quoting.
EXTRA_COLUMNS = [
    *"record finding key row variant size part place placement verdict label metadata".split(),
    *["RECORD_", "earlier_ids", "_salt", "spans", "count", "id", "a.b", "a `b`"],
]
RESULT_COLUMNS = (
    "n_words item_ids kept host shard removed_spans score fingerprint length".split()
)


def create_labels_df(docs_df):
    return docs_df.select("doc_id", (col("doc_id") % 2).alias("label"))


PASSTHROUGH_OPERATORS = {
    "decontamination": lambda df: find_contamination(
        df, df.select(col("doc_id").alias("item_id"), "text")
    ),
    "quality_classifier": lambda df: score_quality(
        df, fit_quality_model(df, create_labels_df(df), ["source"], steps=3), ["source"]
    ),
    "passage_dedup": remove_repeated_passages,
    "sharding": lambda df: assign_shards(df, 3),
    "quality_rules": apply_quality_rules,
    "toxicity": lambda df: score_toxicity(
        df, fit_toxicity_model(df, create_labels_df(df), steps=3)
    ),
    "suffix_dedup": lambda df: remove_repeated_bytes(df, waves=1),
}
OPERATORS = PASSTHROUGH_OPERATORS | {
    "simhash": simhash_groups,
    "lm_scoring": lambda df: score_documents(df, Pieces.of({b"ka": -1.0}), passes=1),
    "packing": lambda df: pack_documents(df, get_tokenizer_path(BYTE_TOKENIZER), 2),
}


def create_edge_case_df(spark, rows):
    literal_columns = {name: lit("extra") for name in EXTRA_COLUMNS + RESULT_COLUMNS}
    source = when(col("doc_id") > 1, "host")
    return create_docs_df(spark, rows).withColumns(
        literal_columns | {"source": source, "tags": expr("map(1, 2)")}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert OPERATORS[name](create_edge_case_df(spark, [])).collect() == []


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", OPERATORS)
def test_each_edge_case_row_produces_one_output_row(spark, name):
    text = generate_text(1, 60)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (2, "other"),
        (None, text),
        (None, None),
        (3, ""),
    ]
    result_df = OPERATORS[name](create_edge_case_df(spark, rows))
    result_rows = result_df.collect()
    assert sorted(str(row.doc_id) for row in result_rows) == sorted(
        str(doc_id) for doc_id, _ in rows
    )
    assert len(set(result_df.columns)) == len(result_df.columns)
    if name in PASSTHROUGH_OPERATORS:
        assert {row[column] for row in result_rows for column in EXTRA_COLUMNS} == {
            "extra"
        }
