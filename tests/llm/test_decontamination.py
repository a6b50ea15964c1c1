import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_docs_df,
    generate_text,
    words,
)
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.fm_index import FMIndex, build_suffix_array
from tillhouse.llm.spans import remove_spans


def reference_tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(texts, items):
    """Yield (word count, matched word count, sorted item IDs, contaminated flag) for each text."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        tokens = reference_tokenize(text)
        for start in range(max(len(tokens) - 12, bool(tokens))):
            item_ids_by_ngram.setdefault(tuple(tokens[start : start + 13]), set()).add(
                item_id
            )
    widths = set(map(len, item_ids_by_ngram))
    for text in texts:
        tokens = reference_tokenize(text)
        hit_indices = set()
        item_ids = set()
        for width in widths:
            for start in range(len(tokens) - width + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(tokens[start : start + width])
                ):
                    hit_indices.update(range(start, start + width))
                    item_ids |= matched_ids
        yield len(tokens), len(hit_indices), sorted(item_ids - {None}), bool(
            hit_indices
        ) and 20 * len(hit_indices) >= len(tokens)


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize(
    ("size", "alphabet"), [(0, 1), (1, 1), (63, 2), (200, 1), (500, 3), (500, 90)]
)
def test_fm_index_locates_all_occurrences(size, alphabet):
    rng = np.random.default_rng(size)
    text = rng.integers(1, alphabet + 1, size).tolist()
    terminated_text = [*text, 0]
    assert build_suffix_array(np.array(terminated_text)).tolist() == sorted(
        range(size + 1), key=lambda n: terminated_text[n:]
    )

    index = FMIndex(np.array(text, int), sample_step=8)
    symbols = np.append(rng.integers(0, alphabet + 3, 100), text[:100]).astype(int)
    starts = np.arange(len(symbols) - 5)
    lengths = rng.integers(1, 6, len(symbols) - 5)
    for start, length, row, count in zip(
        starts, lengths, *index.search(symbols, starts, lengths)
    ):
        pattern = symbols[start : start + length].tolist()
        expected = [
            offset
            for offset in range(size)
            if text[offset : offset + length] == pattern
        ]
        assert sorted(index.locate(np.arange(row, row + count))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 700, "block_bytes": 1500}])
def test_contamination_matches_brute_force(spark, sizes):
    rng = random.Random(3)
    items = [
        (n, generate_text(100 + n, length))
        for n, length in enumerate([1, 2, 12, 13, 14, 40, 60, 90])
    ]
    items += [
        (20, items[5][1]),
        items[5],
        (2, "x"),
        (None, "two WORDS"),
        (21, None),
        (22, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 40_000) + " " + items[4][1],
        "x " * 3_000,
    ]
    for seed in range(120):
        tokens = words(seed, rng.randrange(300))
        for _, item_text in rng.sample(items[:8], rng.randrange(3)):
            offset = rng.randint(0, len(tokens))
            tokens[offset:offset] = item_text.split()[rng.choice([0, 0, 3]) :][
                : rng.randint(10, 50)
            ]
        texts.append(rng.choice([" ", ", ", "\n", "_"]).join(tokens))
    docs_df = create_docs_df(spark, enumerate(texts))
    rows = (
        find_contamination(docs_df, create_benchmark_df(spark, items), **sizes)
        .orderBy("doc_id")
        .collect()
    )
    actual = [(row.n_words, row.n_hit, row.item_ids, row.contaminated) for row in rows]
    assert actual == list(reference_contamination(texts, items))


def test_threshold_boundaries_and_removal_spans(spark):
    item_words = words(1, 13)
    texts = [
        f"{generate_text(2, 247)} {' '.join(item_words)}",
        f"{generate_text(2, 248)} {' '.join(item_words)}",
        " ".join(item_words[:6]),
        " ".join(item_words[6:]),
        f"é <{'-'.join(item_words)}, {' '.join(item_words)}> end",
    ]
    docs_df = create_docs_df(
        spark, enumerate(texts), partitions=1
    ).sortWithinPartitions("doc_id")
    result_df = find_contamination(
        docs_df, create_benchmark_df(spark, [(1, " ".join(item_words))])
    )
    rows = collect_by_doc_id(
        result_df.withColumn("rest", remove_spans(col("text"), col("hit_spans")))
    )
    assert [rows[n].contaminated for n in range(5)] == [True, False, False, False, True]
    assert [rows[n].n_hit for n in range(5)] == [13, 13, 0, 0, 26]
    assert rows[4].rest.decode() == "é <> end"


def test_empty_benchmark_produces_no_matches(spark):
    row = find_contamination(
        create_docs_df(spark, [(1, "some text")]), create_benchmark_df(spark, [])
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)
