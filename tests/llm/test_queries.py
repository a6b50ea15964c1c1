"""Test the named queries on the sample corpus against reference implementations."""

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_lm_scoring import reference_base_scores
from tests.llm.test_packing import best_fit_decreasing, validate_and_count_sequences
from tests.llm.test_quality_rules import plain_statistics
from tests.llm.test_simhash import plain_fingerprint
from tests.llm.test_suffix_dedup import reference_suffix_dedup
from tests.samples import read_dataset
from tillhouse.llm import queries


@pytest.fixture(scope="module")
def texts(small_dataset):
    rows = read_dataset(small_dataset, "documents")
    return dict(sorted((row["doc_id"], row["text"]) for row in rows))


@pytest.fixture
def run(spark, small_dataset):
    return lambda query: sorted(query(spark, small_dataset).collect())


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def in_fold(doc_id, fold, folds):
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def test_decontamination(run, texts, small_dataset):
    items = [
        (row["item_id"], row["text"])
        for row in read_dataset(small_dataset, "benchmark")
    ]
    assert [row[1:] for row in run(queries.decontamination)] == [
        (
            count,
            hits,
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()),
            contaminated,
        )
        for count, hits, ids, contaminated in reference_contamination(
            texts.values(), items
        )
    ]


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds", "accuracy"),
    [
        (queries.quality_classifier, "quality", 0, 5, 0.98),
        (queries.toxicity, "toxic", 1, 3, 0.93),
    ],
)
def test_held_out_accuracy(
    run, texts, small_dataset, query, label, fold, folds, accuracy
):
    labels = {
        row["doc_id"]: row[label] for row in read_dataset(small_dataset, "labels")
    }
    rows = run(query)
    assert [row[:2] for row in rows] == [(n, in_fold(n, fold, folds)) for n in texts]
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= accuracy
    )


def test_simhash_dedup(run, texts):
    rows = run(queries.simhash_dedup)
    assert [row.fingerprint for row in rows] == [
        f"{plain_fingerprint(t):016x}" for t in texts.values()
    ]
    assert len({(texts[row.doc_id], row.component_id) for row in rows}) == len(
        set(texts.values())
    )


def test_passage_dedup_removes_cross_document_duplicates(run, texts):
    def hash_passages(text):
        tokens = text.encode().lower().split()
        return {hash(tuple(tokens[i : i + 50])) for i in range(len(tokens) - 49)}

    seen = set()
    for row in run(queries.passage_dedup):
        assert row.n_bytes - row.n_removed == len(row.kept_text.encode())
        assert seen.isdisjoint(hash_passages(row.kept_text))
        seen |= hash_passages(texts[row.doc_id])


def test_lm_scoring(run, texts):
    train_mask = [not in_fold(doc_id, 2, 7) for doc_id in texts]
    rows = run(queries.lm_scoring)
    assert [row[2:6] for row in rows] == list(
        reference_base_scores(texts.values(), train_mask)
    )
    assert [not row.held_out for row in rows] == train_mask
    assert (
        np.corrcoef([[row.score, row.base_score] for row in rows], rowvar=False)[0, 1]
        > 0.9
    )


def test_sharding(run, texts):
    rows = run(queries.sharding)
    encoded = [text.encode() for text in texts.values()]
    assert [row[1:4] for row in rows] == [
        (len(b) + 1, zlib.crc32(b), "bytes") for b in encoded
    ]
    assert {row.shard for row in rows} == set(range(8))


def test_best_fit_packing(run, texts):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.BYTE_TOKENIZER))
    encodings = tokenizer.encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    ids = {
        doc_id: np.array([*enc.ids, 2], "<u4") for doc_id, enc in zip(texts, encodings)
    }
    rows = run(queries.best_fit_packing)
    lengths = [row.length for row in rows]
    assert sum(lengths) == sum(map(len, ids.values()))
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start :][: row.length])
        for row in rows
    )
    assert validate_and_count_sequences(rows, 1024) <= 1.005 * best_fit_decreasing(
        lengths, 1024
    )


def test_quality_rules(run, texts, small_dataset):
    rows = run(queries.quality_rules)
    assert [row[1:6] for row in rows] == list(map(plain_statistics, texts.values()))
    labels = {
        row["doc_id"]: row["quality"] for row in read_dataset(small_dataset, "labels")
    }
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert all(row.kept for row in eval_rows if labels[row.doc_id])
    assert np.mean([row.kept for row in eval_rows if not labels[row.doc_id]]) < 0.1


def test_suffix_dedup(spark, tiny_dataset):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_dataset(tiny_dataset, "documents")
    )
    expected = []
    for doc_id, spans, deduped in reference_suffix_dedup(rows):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (doc_id, len(deduped) + n_removed, n_removed, len(spans), sha256(deduped))
        )
    assert sorted(queries.suffix_dedup(spark, tiny_dataset).collect()) == expected
