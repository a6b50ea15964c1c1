import random
import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import collect_list

from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df
from tillhouse.llm.sharding import assign_shards, write_shards


def compute_text_sizes(texts):
    return [len((text or "").encode()) + 1 for text in texts]


def test_assigns_shards_by_midpoint_offset(spark, at_both_sizes):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("é" * rng.randrange(400) for _ in range(300)),
        *["same"] * 150,
    ]
    sizes = compute_text_sizes(texts)
    shards = [
        (2 * end - size) * 8 // (2 * sum(sizes))
        for size, end in zip(sizes, accumulate(sizes))
    ]
    rows = (
        assign_shards(create_docs_df(spark, enumerate(texts)), 8)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == texts
    assert [row.shard for row in rows] == shards
    assert [row.slot for row in rows] == [
        i - shards.index(shard) for i, shard in enumerate(shards)
    ]
    for shard in range(8):
        shard_size = sum(
            size for size, row_shard in zip(sizes, shards) if row_shard == shard
        )
        assert abs(shard_size - sum(sizes) / 8) <= max(sizes)


def test_duplicate_rows_and_null_ids_get_unique_slots(spark, as_if_huge):
    docs_df = create_docs_df(spark, [(7, "abc")] * 12 + [(None, "abc")] * 4)
    rows = assign_shards(docs_df, 4).collect()
    assert sorted((row.shard, row.slot) for row in rows) == [
        divmod(i, 4) for i in range(16)
    ]
    assert {row.shard for row in rows if row.doc_id is None} == {0}


def test_oversized_document_leaves_adjacent_shards_empty(spark):
    docs_df = create_docs_df(spark, enumerate(["a", "x" * 2_000_000, "b"]))
    assert [
        row.shard for row in assign_shards(docs_df, 5).orderBy("doc_id").collect()
    ] == [0, 2, 4]


def test_plan_has_no_python_udfs(spark, capsys):
    assign_shards(create_docs_df(spark, [(1, "a")]), 2).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_writes_one_sorted_file_per_shard(spark, tmp_path):
    write_shards(
        create_docs_df(spark, ((n, "text") for n in range(40))),
        4,
        str(tmp_path / "shards"),
    )
    for shard in range(4):
        (file,) = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        ids = spark.read.parquet(str(file)).agg(collect_list("doc_id")).first()[0]
        assert ids == list(range(10 * shard, 10 * shard + 10))


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        assign_shards(create_docs_df(spark, []), 0)
