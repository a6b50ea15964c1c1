import random
import re

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, generate_text
from tillhouse.llm import suffix_dedup
from tillhouse.llm.suffix_dedup import remove_repeated_bytes, find_tied_suffixes


def reference_suffix_dedup(rows, window=50):
    """Yield the document ID, removed spans and remaining bytes for each row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, data in sorted(
        (row for row in encoded if row[0] is not None), reverse=True
    ):
        min_doc_ids.update(
            (data[i : i + window], doc_id) for i in range(len(data) - window + 1)
        )
    for doc_id, data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if doc_id is not None and min_doc_ids[data[i : i + window]] < doc_id:
                mask[i : i + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )


def assert_equals_brute_force(spark, rows, window=50, waves=3):
    result = remove_repeated_bytes(create_docs_df(spark, rows), window, waves).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.removed_spans)), row.kept_bytes or b"")
        for row in result
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_suffix_dedup(rows, window), key=repr
    )


def generate_overlapping_docs(count):
    """Generate documents containing substrings of earlier ones, with IDs in random order."""
    rng = random.Random(4)
    texts = [generate_text(0, 80)]
    for seed in range(1, count):
        source = rng.choice(texts)
        substring = source[rng.randrange(len(source)) :][
            : rng.choice([30, 40, 45, 50, 200, 900])
        ]
        texts.append(
            generate_text(seed, rng.randrange(20))
            + substring
            + generate_text(-seed, rng.randrange(20))
        )
    return list(zip(rng.sample(range(-count, count), count), texts))


@pytest.mark.parametrize("depth", [1, 8, 9, 21])
def test_tied_suffixes_match_duplicate_windows(depth):
    data = np.tile(
        np.random.default_rng(0).choice([0, 1, 255], 700).astype(np.uint8), 2
    )[:1100]
    windows = [data[i : i + depth].tobytes() for i in range(len(data) - depth + 1)]
    offsets, group_starts = find_tied_suffixes(data, np.arange(len(windows)), depth)
    duplicates = sorted(window for window in windows if windows.count(window) > 1)
    assert [windows[offset] for offset in offsets] == duplicates
    assert [windows[offset] for offset in offsets[group_starts]] == sorted(
        set(duplicates)
    )


@pytest.mark.parametrize(("window", "waves"), [(50, 3), (16, 1), (120, 2)])
def test_dedup_matches_brute_force(spark, window, waves):
    assert_equals_brute_force(spark, generate_overlapping_docs(300), window, waves)


def test_edge_cases_match_brute_force(spark, as_if_huge):
    text = "".join(map(chr, range(48, 110)))
    long_text = generate_text(1, 40_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, text),
        (10, text),
        (10, long_text),
        (None, text),
        (11, text[:49]),
    ]
    rows += [
        (12, text[:50]),
        (12, text[:50]),
        (12, "é" + text),
        (13, text[:30]),
        (14, text[30:]),
    ]
    rows += [
        (20, "a" * 5_000),
        (21, "a" * 50),
        (22, "ab" * 900),
        (23, "ba" * 70),
        (24, long_text[7:]),
    ]
    assert_equals_brute_force(spark, rows)


def test_skewed_anchors_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_VOTE_STEP", 1)
    monkeypatch.setattr(suffix_dedup, "_CROWDED_VOTES", 3)
    boilerplate = generate_text(7, 12)
    skewed_rows = [
        (1_000 + n, f"{generate_text(n, 9)} {boilerplate} {generate_text(-n, 9)}")
        for n in range(200)
    ]
    assert_equals_brute_force(spark, generate_overlapping_docs(150) + skewed_rows)
