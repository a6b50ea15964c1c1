import random
from bisect import bisect_left, insort
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_binary_array,
    create_docs_df,
    generate_text,
)
from tillhouse.llm import tokenizing
from tillhouse.llm.packing import assemble_sequences, pack_documents, pack_pieces
from tillhouse.llm.queries import BYTE_TOKENIZER, get_tokenizer_path


def best_fit_decreasing(lengths, capacity):
    free_space, num_bins = [], 0
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        num_bins += index == len(free_space)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return num_bins


def validate_and_count_sequences(rows, capacity):
    sorted_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = [
        list(group) for _, group in groupby(sorted_rows, lambda row: row.sequence_id)
    ]
    for pieces in sequences:
        *starts, end = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == starts and end <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 150_000)
    rng = random.Random(5)
    fragments = [
        *"ast Z.,!'1é\n\t\r  \x85\x1c😀",
        "  ",
        " ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = tokenizing.Encoder(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    for _ in range(4):
        texts = [
            *EDGE_CASE_TEXTS,
            *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(900)),
        ]
        ids, bounds = encoder.encode(to_binary_array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])
        ] == expected


@pytest.mark.parametrize(
    "lengths",
    [
        np.random.default_rng(0).lognormal(5.8, 0.9, 3000).astype(int) % 1024 + 1,
        np.array([1] * 5000),
        np.array([400] * 600 + [224] * 300 + [1024] * 5),
    ],
    ids=["mixed", "tiny", "ties"],
)
def test_packing_efficiency_is_close_to_best_fit_decreasing(spark, as_if_huge, lengths):
    pieces_df = spark.createDataFrame(
        [(length,) for length in lengths.tolist()], "length long"
    )
    rows = pack_pieces(pieces_df, 1024).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert validate_and_count_sequences(rows, 1024) <= 1.005 * best_fit_decreasing(
        lengths, 1024
    )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " the" * 63,
        " the" * 64,
        " the" * 127,
        generate_text(0, 20_000),
        generate_text(1, 8),
    ]
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    packed_df = pack_documents(
        create_docs_df(spark, enumerate(texts)), tokenizer_path, end_id=2, capacity=64
    )
    rows = sorted(packed_df.collect(), key=lambda row: (row.doc_id, row.piece))
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert validate_and_count_sequences(rows, 64) == len(sequences)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for text, (_, doc_pieces) in zip(
        texts, groupby(rows, lambda row: row.doc_id), strict=True
    ):
        ids = []
        for index, piece in enumerate(doc_pieces):
            assert (piece.piece, piece.start) == (index, len(ids))
            assert piece.length == 64 or index == 0
            sequence_tokens = np.frombuffer(sequences[piece.sequence_id], "<u4")
            ids += sequence_tokens[piece.offset :][: piece.length].tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_piece_exceeding_capacity_raises(spark):
    with pytest.raises(Exception, match="length from 1 to 8"):
        pack_pieces(spark.createDataFrame([(9,)], "length long"), 8)
