import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_binary_array,
    collect_by_doc_id,
    create_docs_df,
    generate_text,
)
from tillhouse.llm.lattice import Lattice, Pieces
from tillhouse.llm.lm_scoring import score_documents
from tillhouse.llm.queries import PIECE_VOCABULARY, get_tokenizer_path

PIECE_SCORES = {
    b" ": -2,
    b" a": -1,
    b"a": -2,
    b"b": -3,
    b"ab": -1.5,
    b"aba": -4,
    "é".encode(): -3,
}
PIECE_NAMES = [
    *PIECE_SCORES,
    *(bytes([byte]) for byte in range(256) if bytes([byte]) not in PIECE_SCORES),
]
PIECES = Pieces.of(PIECE_SCORES)


def enumerate_segmentations(word_bytes):
    if not word_bytes:
        yield []
    for piece_id, piece in enumerate(PIECE_NAMES):
        if word_bytes.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word_bytes[len(piece) :])
            )


def reference_marginal(word, weights):
    return sum(weights[path].prod() for path in enumerate_segmentations(b" " + word))


def reference_expected_counts(word_counts, weights):
    piece_counts = np.zeros(len(PIECE_NAMES))
    for word, count in word_counts.items():
        for path in enumerate_segmentations(b" " + word):
            np.add.at(
                piece_counts,
                path,
                count * weights[path].prod() / reference_marginal(word, weights),
            )
    return piece_counts


def reference_base_scores(texts, train_mask):
    """Yield (token count, known token count, total training tokens, base score) for each text."""
    tokenized_docs = [[*(text or "").encode().lower().split(), None] for text in texts]
    counts = Counter(
        token
        for tokens, is_train in zip(tokenized_docs, train_mask)
        if is_train
        for token in tokens
    )
    total = counts.total()
    for tokens in tokenized_docs:
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield len(tokens), sum(
            token in counts for token in tokens
        ), total, pytest.approx(score)


def test_lattice_sums_over_all_segmentations():
    words = ["a", "abab", "aababa", "éb", "zé語"]
    weights = np.exp(PIECES.log_weights)
    counts = {word.encode(): count for count, word in enumerate(words, 1)}
    lattice = Lattice(to_binary_array(words), PIECES)
    expected = [math.log(reference_marginal(word, weights)) for word in counts]
    assert lattice.log_marginals() == pytest.approx(expected)
    assert lattice.expected_counts(np.arange(1, 6)) == pytest.approx(
        reference_expected_counts(counts, weights)
    )


def test_very_long_word_does_not_underflow():
    (actual,) = Lattice(to_binary_array(["z" * 20_000]), PIECES).log_marginals()
    space_log_weight, letter_log_weight = PIECES.log_weights[
        [PIECE_NAMES.index(b" "), PIECE_NAMES.index(b"z")]
    ]
    assert actual == pytest.approx(space_log_weight + 20_000 * letter_log_weight)


@pytest.mark.parametrize("broadcast_bytes", [0, 400, 10**6])
def test_scores_match_brute_force(spark, broadcast_bytes):
    rng = random.Random(7)
    texts = [*EDGE_CASE_TEXTS, "ab " * 50_000, "</s> ab", "ab ab", "ab ab"]
    texts += [
        "".join(rng.choices("aaAbbé  \n", k=rng.randrange(40))) for _ in range(60)
    ]
    train_mask = [doc_id % 4 != 1 for doc_id in range(len(texts))]
    counts_by_doc = [Counter((text or "").encode().lower().split()) for text in texts]
    train_counts = sum(
        (
            doc_counts
            for doc_counts, is_train in zip(counts_by_doc, train_mask)
            if is_train
        ),
        Counter(),
    )
    prior = np.exp(PIECES.log_weights)
    eos_count = sum(train_mask) + 1
    initial_weights = (
        prior * (train_counts.total() + 1) / (train_counts.total() + 1 + eos_count)
    )
    piece_counts = prior * len(prior) + reference_expected_counts(
        train_counts, initial_weights
    )
    weights = piece_counts / (piece_counts.sum() + eos_count)
    eos_prob = eos_count / (piece_counts.sum() + eos_count)

    docs_df = create_docs_df(spark, enumerate(texts))
    is_train = col("doc_id") % 4 != 1
    rows = collect_by_doc_id(
        score_documents(
            docs_df, PIECES, is_train, passes=1, broadcast_bytes=broadcast_bytes
        )
    )
    for doc_id, (doc_counts, base_stats) in enumerate(
        zip(counts_by_doc, reference_base_scores(texts, train_mask))
    ):
        score = sum(
            n * math.log10(reference_marginal(word, weights))
            for word, n in doc_counts.items()
        )
        assert tuple(rows[doc_id]) == (
            doc_id,
            *base_stats,
            pytest.approx(score + math.log10(eos_prob)),
        )


def test_all_tokens_are_unknown_without_training_rows(spark):
    row = score_documents(
        create_docs_df(spark, [(1, "a b")]), PIECES, lit(None).cast("boolean")
    ).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert -math.inf < row.score < 0


def test_trained_model_scores_held_out_text_above_reversed_text(spark):
    held_out = generate_text("held out", 300)
    docs_df = create_docs_df(
        spark,
        enumerate(
            [held_out, held_out[::-1], *(generate_text(n, 800) for n in range(40))]
        ),
    )
    pieces = Pieces.load(get_tokenizer_path(PIECE_VOCABULARY))
    is_train = col("doc_id") > 1
    untrained, trained = (
        collect_by_doc_id(score_documents(docs_df, pieces, is_train, passes))
        for passes in (0, 2)
    )
    assert trained[0].score > 0.7 * untrained[0].score
    assert trained[0].score > 0.7 * trained[1].score
