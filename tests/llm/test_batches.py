import numpy as np
import pytest

from tests.llm.corpora import collect_by_doc_id, create_docs_df, generate_text
from tillhouse.llm import batches
from tillhouse.llm.frames import select_keyed_texts
from tillhouse.llm.passage_dedup import remove_repeated_passages
from tillhouse.session import settings


@pytest.fixture
def tiny_buffers(spark, monkeypatch):
    """Use single-row Arrow batches and make each one overflow the bucket buffer."""
    monkeypatch.setattr(batches, "_BUCKET_BUFFER_BYTES", 0)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        yield


def collect_bucket_parts(spark, flush_fn):
    texts_df = select_keyed_texts(
        create_docs_df(spark, [(n, "text") for n in range(60)], partitions=6)
    )
    parts_df = batches.map_reduce_by_bucket(
        texts_df,
        lambda chunk: {"bucket": np.zeros(len(chunk), int), "doc_id": chunk["doc_id"]},
        "doc_id long",
        lambda records: {"ids": [records["doc_id"].to_pylist()]},
        "ids array<long>",
        shed=flush_fn,
    )
    return [sorted(row.ids) for row in parts_df.collect()]


def test_bucket_is_reduced_once_without_partial_flush(spark, tiny_buffers):
    assert collect_bucket_parts(spark, None) == [list(range(60))]


def test_partial_flush_splits_bucket_without_losing_records(spark, tiny_buffers):
    parts = collect_bucket_parts(spark, lambda records: (records[:1], records[1:]))
    assert sorted(n for part in parts for n in part) == list(range(60))
    assert max(map(len, parts)) < 30


def test_partial_flush_does_not_affect_cross_partition_passage_dedup(spark, request):
    passage = generate_text("shared", 70)
    texts = {
        n: f"{generate_text(n, 20 + n)} {passage} {generate_text(-n, 60)}"
        for n in range(40, 0, -1)
    }
    docs_df = create_docs_df(spark, texts.items(), partitions=12)
    baseline = collect_by_doc_id(remove_repeated_passages(docs_df))
    request.getfixturevalue("tiny_buffers")
    assert collect_by_doc_id(remove_repeated_passages(docs_df)) == baseline
    expected = {n: text.replace(passage, "") for n, text in texts.items()} | {
        1: texts[1]
    }
    assert {n: row.kept_text for n, row in baseline.items()} == expected
