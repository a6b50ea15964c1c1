import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_binary_array,
    create_docs_df,
    generate_text,
    words,
)
from tillhouse.llm.hashing import xxh64
from tillhouse.llm.simhash import (
    Grid,
    drop_near_duplicates,
    find_fingerprint_edges,
    compute_fingerprints,
    simhash_groups,
)
from tillhouse.sources.scratch import materialize


def plain_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = [
        b" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_xxh64_matches_xxhash_across_input_lengths():
    data = np.random.default_rng(0).integers(0, 256, 70).astype(np.uint8)
    expected = [xxhash.xxh64_intdigest(data[start:], 42) for start in range(71)]
    assert xxh64(data, np.arange(71), np.full(71, 70), 42).tolist() == expected


def test_fingerprints_match_reference():
    texts = [
        *EDGE_CASE_TEXTS,
        "A b C d",
        "a a a a a b",
        generate_text(1, 5_000),
        *(generate_text(n, n) for n in range(30)),
    ]
    actual = (
        compute_fingerprints(to_binary_array([*texts, None]), 3)
        .view(np.uint64)
        .tolist()
    )
    assert actual == [*map(plain_fingerprint, texts), 0]


@pytest.mark.parametrize(
    ("segments", "radius", "tile_size"), [(1, 2, 16), (3, 3, 4), (8, 2, 1024)]
)
def test_tiled_components_match_brute_force(
    spark, as_if_huge, segments, radius, tile_size
):
    rng = random.Random(segments)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        values.append(rng.choice(values) ^ flip_mask)
    values = set(values)
    near_pairs = [
        (a, b)
        for a in values
        for b in values
        if a < b and (a ^ b).bit_count() <= radius
    ]
    signed = np.array(list(values), np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    edges = find_fingerprint_edges(
        fingerprints_df, Grid(segments, radius), tile_size
    ).collect()
    assert find_connected_components(
        values, [(a % 2**64, b % 2**64) for a, b in edges]
    ) == find_connected_components(values, near_pairs)


def test_grid_segments_increase_with_input_size():
    segment_counts = [
        Grid.fitting(count, 2).segments for count in (0, 10**5, 10**7, 10**10)
    ]
    assert segment_counts[0] == 1 and segment_counts == sorted(set(segment_counts))


def test_groups_match_brute_force(spark):
    mutated_words = words(0, 600)
    texts = [*EDGE_CASE_TEXTS, *[generate_text(1, 50)] * 40]
    for step in range(60):
        mutated_words[step * 9] = "changed"
        texts += [" ".join(mutated_words), generate_text(step, 25)]
    hashes = dict(enumerate(map(plain_fingerprint, texts)))
    near_pairs = [
        (a, b)
        for a in hashes
        for b in hashes
        if (hashes[a] ^ hashes[b]).bit_count() <= 2
    ]
    groups = find_connected_components(hashes, near_pairs)
    assert any(
        len({hashes[member] for member in group}) > 3 for group in groups.values()
    )
    rows = simhash_groups(create_docs_df(spark, enumerate(texts))).collect()
    actual = sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    )
    assert actual == [
        (doc_id, hashes[doc_id], min(groups[doc_id])) for doc_id in hashes
    ]


def test_keeps_one_row_per_duplicate_group(spark):
    first, second, third, fourth = (generate_text(seed, 30) for seed in range(4))
    rows = [(5, first), (3, first), (3, first), (None, first), (8, second), (8, third)]
    rows += [(10, None), (9, ""), (None, fourth)]
    actual = drop_near_duplicates(create_docs_df(spark, rows)).collect()
    expected = [(3, first), (8, second), (8, third), (9, ""), (None, fourth)]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_partially_deduplicates_texts_before_single_shuffle(
    spark, at_both_sizes, capsys
):
    rows = [
        *[(0, generate_text(0, 20))] * 200,
        *((n, generate_text(n, 20)) for n in range(1, 10)),
    ]
    deduped_df = drop_near_duplicates(materialize(create_docs_df(spark, rows)))
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(10))
    deduped_df.explain()
    text_subplan = capsys.readouterr().out.partition("FileScan")[0]
    operators = re.findall(r"\bExchange\b|\bPartial\b|\bLeftSemi\b", text_subplan)
    assert operators == ["LeftSemi", "Exchange", "Partial"]
