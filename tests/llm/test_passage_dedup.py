import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_binary_array,
    collect_by_doc_id,
    create_docs_df,
    generate_text,
    words,
)
from tests.shuffling import count_shuffled_rows
from tillhouse.llm import passage_dedup, passage_search
from tillhouse.llm.arrays import mix64
from tillhouse.llm.compact_windows import (
    TokenSequences,
    sliding_distinct_count,
    sliding_jaccard,
)
from tillhouse.llm.frames import settle
from tillhouse.llm.passage_dedup import PassageConfig, remove_repeated_passages
from tillhouse.llm.words import split_words
from tillhouse.session import settings
from tillhouse.sources import scratch


def get_removed_word_indices(row):
    starts = [
        match.start() for match in re.finditer(rb"\S+", (row.text or "").encode())
    ]
    return {
        n
        for n, start in enumerate(starts)
        if any(a <= start < b for a, b in row.removed_spans)
    }


def reference_exact_duplicates(texts):
    """For each text, yield the word indices in 50-word windows that occur in an earlier text."""
    seen_windows = set()
    for text in texts:
        tokens = text.lower().split()
        windows = [
            tuple(tokens[start : start + 50]) for start in range(len(tokens) - 49)
        ]
        yield {
            start + n
            for start, window in enumerate(windows)
            if window in seen_windows
            for n in range(50)
        }
        seen_windows.update(windows)


def reference_near_duplicates(texts, min_jaccard):
    """For each text, yield the word indices in 50-word windows similar to an earlier text's."""
    windows_by_shingle = {}
    for text in texts:
        tokens = text.lower().split()
        shingles = [
            tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)
        ]
        windows = [
            frozenset(shingles[start : start + 46])
            for start in range(len(shingles) - 45)
        ]
        duplicate_indices = set()
        for start, window in enumerate(windows):
            # A matching window is missing at most nine of these shingles, so probing ten is enough.
            candidates = set().union(
                *(windows_by_shingle.get(shingle, ()) for shingle in list(window)[:10])
            )
            if any(
                len(window & candidate) >= min_jaccard * len(window | candidate)
                for candidate in candidates
            ):
                duplicate_indices.update(range(start, start + 50))
        yield duplicate_indices
        for window in windows:
            for shingle in window:
                windows_by_shingle.setdefault(shingle, set()).add(window)


def compute_band_signatures(text):
    """Return the set of LSH band signatures for each 50-word window in the text."""
    shingles, bounds = split_words(to_binary_array([text])).shingles(5)
    window_signatures = [set() for _ in range(len(shingles) - 45)]
    for seed in range(0, 8, 2):
        runs = TokenSequences(shingles, bounds, 46).signature_runs(
            range(seed, seed + 2)
        )
        for signature, first, last in zip(runs.signature, runs.first, runs.last):
            for signatures in window_signatures[first : last + 1]:
                signatures.add(signature)
    return window_signatures


def reference_removals(texts, within_bands=False):
    """Yield the word indices to remove per text, by brute-force comparison with earlier texts."""
    seen_windows = {}
    for text in texts:
        tokens = text.lower().split()
        shingles = [
            " ".join(tokens[start : start + 5]) for start in range(len(tokens) - 4)
        ]
        windows = [
            frozenset(shingles[start : start + 46])
            for start in range(len(shingles) - 45)
        ]
        duplicate_indices, signatures = set(), compute_band_signatures(text)
        for start, window in enumerate(windows):
            for candidate, candidate_signatures in seen_windows.items():
                if within_bands and signatures[start].isdisjoint(candidate_signatures):
                    continue
                overlap = len(window & candidate)
                if overlap / (len(window) + len(candidate) - overlap) >= 0.8:
                    shared_indices = [
                        n for n in range(start, start + 46) if shingles[n] in candidate
                    ]
                    duplicate_indices.update(
                        range(shared_indices[0], shared_indices[-1] + 5)
                    )
        mask = "".join(" x"[n in duplicate_indices] for n in range(len(tokens)))
        yield {n for match in re.finditer("x{50,}", mask) for n in range(*match.span())}
        seen_windows.update(zip(windows, signatures))


def make_boilerplate_notice(name, date):
    """Build a synthetic 60-word notice in which only the name and date words vary."""
    tokens = words("notice", 60)
    tokens[20], tokens[40] = f"name{name}", f"date{date}"
    return " ".join(tokens)


def make_segment(doc_id, tokens, target_indices=()):
    metadata = {"doc_id": doc_id, "variant": 0, "signature": 0, "first": 0, "offset": 0}
    return metadata | {
        "text": " ".join(tokens).encode(),
        "wanted": list(target_indices),
    }


@pytest.mark.parametrize("alphabet", [1, 4, 10_000])
def test_compact_windows_cover_every_long_subsequence_once(alphabet):
    tokens = np.random.default_rng(1).integers(0, alphabet, 150).astype(np.uint64)
    bounds, width = [0, 0, 5, 11, 90, 150], 6
    windows = TokenSequences(tokens, np.array(bounds), width).compact_windows(seed=3)
    centres = [
        ((start, end), centre)
        for left, centre, right in zip(windows.left, windows.centre, windows.right)
        for start in range(left, centre + 1)
        for end in range(max(centre + 1, start + width), right + 1)
    ]
    ranges = zip(bounds, bounds[1:])
    expected_spans = [
        (a, b)
        for low, high in ranges
        for a in range(low, high)
        for b in range(a + width, high + 1)
    ]
    assert sorted(span for span, _ in centres) == expected_spans
    minhash_tokens = {}
    for (start, end), centre in centres:
        assert tokens[centre] not in tokens[start:centre]
        assert (
            minhash_tokens.setdefault(frozenset(tokens[start:end]), tokens[centre])
            == tokens[centre]
        )


@pytest.mark.parametrize("width", [1, 2, 32, 46])
@pytest.mark.parametrize("alphabet", [1, 3, 60, 10_000])
def test_compact_windows_match_cartesian_tree_nodes_meeting_min_width(width, alphabet):
    def build_nodes(left, right):
        if right - left < width:
            return []
        centre = left + hashes[left:right].argmin()
        return [
            *build_nodes(left, centre),
            (left, centre, right),
            *build_nodes(centre + 1, right),
        ]

    tokens = np.random.default_rng(3).integers(0, alphabet, 700).astype(np.uint64)
    bounds = [0, 45, 45, 91, 500, 700, 700]
    hashes = mix64(tokens) * (mix64(np.array([4])) | 1)
    actual = TokenSequences(tokens, np.array(bounds), width).compact_windows(seed=3)
    expected = [node for span in zip(bounds, bounds[1:]) for node in build_nodes(*span)]
    assert list(zip(actual.left, actual.centre, actual.right)) == expected


@pytest.mark.parametrize("spacing", [1, 2**27])
def test_sliding_distinct_count_has_no_int32_collisions(spacing):
    tokens = np.random.default_rng(4).integers(0, 9, (5, 40, 2), np.int32) * spacing
    actual = sliding_distinct_count(tokens, 7)
    for row, start in np.ndindex(5, 34):
        assert actual[row, start] == len(set(tokens[row, start : start + 7].ravel()))


def test_sliding_jaccard_matches_set_based_reference():
    left, right = np.random.default_rng(2).integers(-6, 6, (2, 20, 30))
    actual = sliding_jaccard(left, right, 7)
    for row, start in np.ndindex(20, 24):
        left_set, right_set = (
            set(tokens[row, start : start + 7]) for tokens in (left, right)
        )
        assert actual[row, start] == len(left_set & right_set) / len(
            left_set | right_set
        )


def test_keeps_first_occurrence_and_removes_only_duplicate_spans(spark, at_both_sizes):
    passage = generate_text("passage", 50)
    short_passage = generate_text("short", 49)
    edited_words = words("long", 400)
    edited_words[100], edited_words[250] = "swapped", "two words"
    texts = [
        f"{generate_text(n, 20 + n)}{n} {passage} {n}{generate_text(-n - 1, 30)}"
        for n in range(60)
    ]
    texts += [
        f"{generate_text(n, 70)} {short_passage} {generate_text(-n, 70)}"
        for n in (100, 101)
    ]
    texts += [
        generate_text("long", 400),
        " ".join(edited_words),
        generate_text(102, 300),
    ]
    rows = collect_by_doc_id(
        remove_repeated_passages(create_docs_df(spark, enumerate(texts)))
    )
    for n in range(1, 60):
        assert (
            rows[n].kept_text
            == f"{generate_text(n, 20 + n)}{n}  {n}{generate_text(-n - 1, 30)}"
        )
        assert rows[n].source_ids[0] == 0 and rows[n].source_ids[-1] < n
    assert set(rows[63].kept_text.split()) <= {"two", "words"} and rows[
        63
    ].source_ids == [62]
    assert all(
        rows[n].kept_text == texts[n] and not rows[n].source_ids
        for n in (0, 60, 61, 62, 64)
    )


@pytest.mark.parametrize(
    "passages", [PassageConfig(), PassageConfig(bands=1, band_hashes=1)]
)
def test_removals_are_bounded_by_exact_and_near_duplicates(spark, passages):
    rng = random.Random(6)
    texts = [generate_text("first", 200), "la " * 70, "di da " * 40 + "la " * 55]
    for seed in range(70):
        tokens = words(seed, rng.randrange(30))
        for _ in range(rng.randint(1, 3)):
            source = rng.choice(texts).split()
            tokens += source[rng.randint(0, len(source) // 3) :][
                : rng.choice([20, 35, 44, 50, 90])
            ]
        if seed % 3 == 0:
            tokens[rng.randrange(len(tokens))] = "edited"
        texts.append(" ".join(tokens))
    rows = collect_by_doc_id(
        remove_repeated_passages(create_docs_df(spark, enumerate(texts)), passages)
    )
    bounds = list(
        zip(reference_exact_duplicates(texts), reference_near_duplicates(texts, 0.8))
    )
    assert sum(bool(exact_matches) for exact_matches, _ in bounds) > 15
    for doc_id, (exact_matches, near_matches) in enumerate(bounds):
        assert exact_matches <= get_removed_word_indices(rows[doc_id]) <= near_matches


def test_recall_is_high_at_similarity_threshold(spark):
    rows = []
    for seed in range(200):
        tokens = words(f"passage {seed}", 51)
        rows.append((seed, f"{generate_text(seed, 30)} {' '.join(tokens)}"))
        tokens[25] = "edited"
        rows.append(
            (1_000 + seed, f"{' '.join(tokens)} {generate_text(1_000 + seed, 30)}")
        )
    result_rows = remove_repeated_passages(create_docs_df(spark, rows)).collect()
    duplicate_ids = [row.doc_id for row in result_rows if row.source_ids]
    assert min(duplicate_ids) >= 1_000 and len(duplicate_ids) >= 192


def test_finds_near_duplicate_after_less_similar_candidates(spark, at_both_sizes):
    texts = [make_boilerplate_notice(n, n) for n in range(40)] + [
        make_boilerplate_notice(n, -n) for n in range(20, 40)
    ]
    rows = collect_by_doc_id(
        remove_repeated_passages(create_docs_df(spark, enumerate(texts)))
    )
    assert [rows[n].kept_text for n in range(60)] == texts[:40] + [""] * 20
    assert [rows[n].source_ids for n in range(40, 60)] == [[n] for n in range(20, 40)]


@pytest.mark.parametrize("many_tiles", [False, True])
def test_template_variant_removals_are_within_brute_force_bounds(
    spark, monkeypatch, many_tiles
):
    if many_tiles:
        monkeypatch.setattr(passage_search, "_TILE", 16)
        monkeypatch.setattr(passage_search, "_LANE", 16)
    rng = random.Random(7)
    texts = [
        make_boilerplate_notice(rng.randrange(200), rng.randrange(200))
        for _ in range(300)
    ]
    rows = collect_by_doc_id(
        remove_repeated_passages(create_docs_df(spark, enumerate(texts)))
    )
    bounds = list(
        zip(reference_removals(texts, within_bands=True), reference_removals(texts))
    )
    assert 100 < sum(bool(near_matches) for _, near_matches in bounds) < 300
    for doc_id, (band_matches, near_matches) in enumerate(bounds):
        assert band_matches <= get_removed_word_indices(rows[doc_id]) <= near_matches
        assert bool(rows[doc_id].source_ids) == bool(near_matches)


def test_handles_edge_case_rows_regardless_of_partitioning(spark):
    text = generate_text(1, 60)
    other_text = generate_text(2, 60)
    long_text = generate_text(3, 40_000)
    retained_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, text),
        (10, text),
        (None, text),
        (11, other_text),
        (20, long_text),
    ]
    duplicate_rows = [(11, text), (12, text), (12, text), (21, long_text)]
    expected = [(*row, row[1]) for row in retained_rows] + [
        (*row, "") for row in duplicate_rows
    ]
    for partitions in (1, 7):
        result_df = remove_repeated_passages(
            create_docs_df(spark, retained_rows + duplicate_rows, partitions)
        )
        actual = map(tuple, result_df.select("doc_id", "text", "kept_text").collect())
        assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_exact_duplicates_do_not_inflate_searched_segment_count(spark, monkeypatch):
    def search_spy(segments_df, config):
        segment_counts.append(segments_df.count())
        return passage_search.search_holders(segments_df, config)

    segment_counts, num_copies = [], 1_000
    monkeypatch.setattr(passage_dedup, "search_holders", search_spy)
    texts = (
        [make_boilerplate_notice(0, 0)] * num_copies
        + [make_boilerplate_notice(n, n) for n in range(1, 21)]
        + [make_boilerplate_notice(20, 21)]
    )
    rows = collect_by_doc_id(
        remove_repeated_passages(create_docs_df(spark, enumerate(texts)))
    )
    assert [rows[n].kept_text for n in range(num_copies)] == [texts[0]] + [""] * (
        num_copies - 1
    )
    _, *expected = reference_removals(texts[num_copies - 1 :], within_bands=True)
    assert (
        expected[-1]
        and [get_removed_word_indices(rows[n]) for n in range(num_copies, len(texts))]
        == expected
    )
    assert 0 < segment_counts[0] < num_copies / 2


def test_prunes_candidates_that_share_only_a_repetitive_prefix(monkeypatch):
    def repeated_spy(queries, query_index, candidates, candidate_index, config):
        compared_ids.append(candidates.ids[candidate_index])
        return original_repeated(
            queries, query_index, candidates, candidate_index, config
        )

    def make_prefixed_segment(doc_id, suffix_id):
        """Build a segment with a shared, repetitive 45-word prefix and a five-word suffix."""
        text = " ".join(
            words("refrain", 5) * 9 + [f"end{suffix_id}-{n}" for n in range(5)]
        )
        metadata = {
            "doc_id": doc_id,
            "variant": 0,
            "signature": 0,
            "first": 0,
            "offset": 0,
        }
        return metadata | {"text": text.encode(), "wanted": list(range(50))}

    compared_ids = []
    original_repeated = passage_search._repeated
    monkeypatch.setattr(passage_search, "_repeated", repeated_spy)
    batch_data = {
        "seekers": [[make_prefixed_segment(100, 70)]],
        "holders": [[make_prefixed_segment(n, n) for n in range(100)]],
    }
    [[match]] = passage_search._compare_segments(
        pa.record_batch(batch_data), PassageConfig()
    )["matches"]
    assert (match["first"], match["beyond"], match["source_id"]) == (0, 50, 70)
    assert compared_ids == [70]


def test_prunes_queries_whose_target_words_cannot_match(monkeypatch):
    def within_reach_spy(queries, query_index, *args):
        compared_ids.append(queries.ids[query_index])
        return original_within_reach(queries, query_index, *args)

    compared_ids = []
    original_within_reach = passage_search._within_reach
    monkeypatch.setattr(passage_search, "_within_reach", within_reach_spy)
    candidate_words = [words(n, 60) for n in range(300)]
    suffixes = [
        candidate_words[n][-3:] if n == 270 else words(-n - 1, 3) for n in range(300)
    ]
    query_segments = [
        [make_segment(300 + n, candidate_words[n][:-3] + suffixes[n], [57, 58, 59])]
        for n in range(300)
    ]
    batch_data = {
        "seekers": query_segments,
        "holders": [[make_segment(n, candidate_words[n])] for n in range(300)],
    }
    result = passage_search._compare_segments(
        pa.record_batch(batch_data), PassageConfig()
    )
    [[match]] = filter(None, result["matches"])
    assert (match["first"], match["beyond"], match["source_id"]) == (0, 60, 270)
    assert np.flatnonzero(result["done"]).tolist() == [270]
    assert compared_ids == [570]


def test_batch_query_prefilter_preserves_all_matches(monkeypatch):
    def make_variant(doc_id, template):
        tokens = template[rng.randrange(10) :][: rng.randint(50, 80)]
        for _ in range(rng.randrange(4)):
            tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(3)}"
        return make_segment(doc_id, tokens, rng.sample(range(len(tokens)), 3))

    def run_comparison():
        return pa.record_batch(
            passage_search._compare_segments(
                pa.record_batch(batch_data), PassageConfig()
            )
        )

    rng = random.Random(8)
    templates = [(words(n, rng.choice([1, 7, 30, 90])) * 90)[:90] for n in range(40)]
    batch_data = {
        "seekers": [
            [make_variant(rng.randrange(45), tokens) for _ in range(5)]
            for tokens in templates
        ],
        "holders": [
            [make_variant(n, tokens) for n in range(rng.choice([2, 40]))]
            for tokens in templates
        ],
    }
    prefiltered = run_comparison()
    monkeypatch.setattr(passage_search, "_FEW_HOLDERS", 0)
    assert (
        prefiltered.equals(run_comparison())
        and 20 < sum(prefiltered["done"].to_pylist()) < 180
    )


def test_texts_without_shared_passages_are_not_shuffled(spark, monkeypatch):
    def map_chunks_spy(df, map_fn, schema):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return original_map_chunks(df, map_fn, schema)

    shuffled_row_counts = []
    original_map_chunks = passage_dedup.map_chunks
    monkeypatch.setattr(passage_dedup, "map_chunks", map_chunks_spy)
    texts = [
        make_boilerplate_notice(0, 0),
        make_boilerplate_notice(1, 1),
        make_boilerplate_notice(1, 1),
    ] + [generate_text(n, 60) for n in range(1_000)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = remove_repeated_passages(
            settle(create_docs_df(spark, enumerate(texts)))
        )
        shuffled_row_counts.append(count_shuffled_rows(result_df))
    rows = collect_by_doc_id(result_df)
    assert [rows[n].kept_text for n in range(len(texts))] == [
        *texts[:2],
        "",
        *texts[3:],
    ]
    assert len(shuffled_row_counts) == 4 and max(shuffled_row_counts) < 100


def test_first_candidate_scratch_files_are_deleted_before_extended_search(
    spark, monkeypatch, tmp_path
):
    def search_stub(segments_df, config):
        stored_schemas.update(
            tuple(pq.read_schema(file).names) for file in tmp_path.rglob("*.parquet")
        )
        stored_schemas.remove(tuple(segments_df.columns))
        return []

    stored_schemas = set()
    monkeypatch.setattr(passage_dedup, "search_holders", search_stub)
    monkeypatch.setattr(scratch, "_shared_root", lambda spark: str(tmp_path))
    remove_repeated_passages(
        create_docs_df(
            spark, enumerate(make_boilerplate_notice(n, n) for n in range(3))
        )
    )
    assert stored_schemas == {("doc_id", "variant", "matches", "unsettled")}
