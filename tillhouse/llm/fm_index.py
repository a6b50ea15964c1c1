"""An FM-index over a sequence of integer symbols, with batched phrase search.

See Ferragina and Manzini, "Opportunistic data structures with applications" (2000). The wavelet
tree is stored level by level as in Claude and Navarro, "The wavelet matrix" (2012).
"""

import numpy as np

from tillhouse.llm.arrays import sizes_to_bounds, mark_run_starts


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = sizes_to_bounds(np.bitwise_count(self._words).astype(np.int64))
        self.zeros = len(bits) - self._before[-1]

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return self._words[places >> 6] >> (places & 63).astype(np.uint64) & 1 == 1

    def rank(self, places: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_bits_mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - 1
        return self._before[places >> 6] + np.bitwise_count(
            self._words[places >> 6] & low_bits_mask
        )


class WaveletTree:
    """Answers rank queries over a symbol sequence, using one bit vector per symbol bit.

    Each level partitions zeros before ones, starting with the lowest bit, so the sequence ends up
    stably sorted. Following a position down the levels therefore gives the number of smaller
    symbols plus the symbol's rank at that position, which is the FM-index's LF mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, places: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus earlier equal ones, by default for each position's symbol."""
        for bit, level in enumerate(self._levels):
            is_set = level[places] if symbols is None else symbols & (1 << bit) != 0
            ones_before = level.rank(places)
            places = np.where(is_set, level.zeros + ones_before, places - ones_before)
        return places


class FMIndex:
    """The Burrows-Wheeler transform of positive symbols, with every `sample_step`-th text position.

    A *row* is an index into the suffix array. Neither the full suffix array nor the text is stored.
    """

    def __init__(self, symbols: np.ndarray, sample_step: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_step == 0
        self._rows, self._largest = len(text), text.max()
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the match count for each phrase, a slice of `symbols`.

        Uses backward search, stopping early for a phrase once its row range is empty.
        """
        row_ranges = np.repeat([[0], [self._rows]], len(starts), axis=1)
        active = np.flatnonzero(lengths)
        matched_length = 0
        while len(active):
            matched_length += 1
            symbol = symbols[starts[active] + lengths[active] - matched_length]
            next_ranges = self._preceding.sorted_rank(row_ranges[:, active], symbol)
            row_ranges[:, active] = next_ranges * (
                (symbol > 0) & (symbol <= self._largest)
            )
            active = active[
                (row_ranges[0, active] < row_ranges[1, active])
                & (lengths[active] > matched_length)
            ]
        return row_ranges[0], row_ranges[1] - row_ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by stepping back to a sampled position."""
        positions = np.zeros(len(rows), np.int64)
        active, steps = np.arange(len(rows)), 0
        while len(active):
            is_sampled = self._sampled[rows]
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. `text` must end with a unique zero sentinel.

    The first pass sorts on as many symbols as fit in 63 bits. Later passes sort only tied suffixes.
    """
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= text[offset:]

    suffix_array = suffixes = np.argsort(keys)
    keys = keys[suffix_array]
    rows = np.arange(size)
    rank = np.empty(size, np.int64)
    while True:
        is_run_start = mark_run_starts(keys)
        rank[suffixes] = np.maximum.accumulate(rows * is_run_start)
        rows = rows[~(is_run_start & np.append(is_run_start[1:], True))]
        if not len(rows):
            return suffix_array
        suffixes = suffix_array[rows]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        sort_order = np.argsort(keys)
        suffix_array[rows] = suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        prefix_length = 2 * prefix_length
