"""MinHash signatures of all long subsequences of token sequences, in linear space.

In the Cartesian tree of the token hashes, a node is the minimum of its subtree's range. All
subsequences that lie in that range and contain the node share its MinHash, so one *compact window*
represents them all. Only about `2 / width` of the nodes have a range of `width` tokens or more. See
Peng, Wang and Deng, "Near-duplicate sequence search at scale for large language model memorization
evaluation" (2023).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import mix64, bounds_to_segment_ids, mark_run_starts


@dataclass(frozen=True)
class CompactWindows:
    """Nodes in token order: the hash at `centre` is the leftmost minimum of `[left, right)`."""

    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


@dataclass(frozen=True)
class SignatureRuns:
    """Runs of subsequences that share a `signature`, with start positions from `first` to `last`.

    Each contains the token at `anchor`, which is used to align it with others of that signature.
    """

    signature: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray


class TokenSequences:
    """Sequences of 64-bit tokens, delimited by `bounds` and read in subsequences of `width`."""

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray, width: int):
        self._tokens = mix64(tokens)
        self._bounds = bounds
        self._width = width

    def compact_windows(self, seed: int) -> CompactWindows:
        """Return each sequence's tree nodes spanning at least `width` tokens for one hash function.

        Such a node is the minimum of some `width` consecutive hashes, as are the ancestors that
        bound its range. The trees are therefore built from those few minima alone.
        """
        hashes = self._tokens * (int(mix64(np.array([seed + 1]))[0]) | 1)
        # The upper 32 bits are faster to compare, and every true minimum is also minimal in them.
        centre = _find_window_minima((hashes >> 32).astype(np.uint32), self._width)
        prev_smaller, next_smaller = _find_nearest_smaller_bounds(hashes[centre])
        positions = np.concatenate([[-1], centre, [len(hashes)]])
        sequence_ids = bounds_to_segment_ids(np.searchsorted(centre, self._bounds))
        left = np.maximum(positions[prev_smaller + 1] + 1, self._bounds[sequence_ids])
        right = np.minimum(positions[next_smaller + 1], self._bounds[sequence_ids + 1])
        has_min_width = right - left >= self._width
        return CompactWindows(
            left[has_min_width], centre[has_min_width], right[has_min_width]
        )

    def signature_runs(self, seeds: range) -> SignatureRuns:
        """Join the compact windows of several hash functions on the start positions they cover."""
        trees = [self.compact_windows(seed) for seed in seeds]
        starts_by_tree = [
            np.maximum(tree.left, tree.centre - self._width + 1) for tree in trees
        ]
        first = np.sort(np.concatenate(starts_by_tree))
        first = first[mark_run_starts(first)]
        signature = np.zeros(len(first), np.uint64)
        last = len(self._tokens)
        for seed, tree, tree_starts in zip(seeds, trees, starts_by_tree):
            node = np.searchsorted(tree_starts, first, "right") - 1
            anchor = tree.centre[node]
            last = np.minimum(last, np.minimum(anchor, tree.right[node] - self._width))
            signature = mix64(signature + self._tokens[anchor] + seed)
        return SignatureRuns(signature, first, last, anchor)


def _find_window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the indices of unsigned values that are the minimum of some window of size `width`."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    minima = _sliding_extreme(np.minimum, values, width)
    return np.flatnonzero(
        values == _sliding_extreme(np.maximum, np.pad(minima, width - 1), width)
    )


def _sliding_extreme(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding minimum or maximum over `width` values by doubling the window size."""
    current_width = 1
    while step := min(current_width, width - current_width):
        values = ufunc(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_nearest_smaller_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each element's previous smaller-or-equal and next smaller values.

    Equal values are skipped in a single jump so that duplicates do not slow down the search.
    """
    prev_smaller = _find_previous_boundary(values, np.greater_equal)
    next_smaller = (
        len(values) - 1 - _find_previous_boundary(values[::-1], np.greater_equal)[::-1]
    )
    return _find_previous_boundary(values, np.greater, prev_smaller), next_smaller


def _find_previous_boundary(
    values: np.ndarray, predicate: np.ufunc, jumps: np.ndarray | None = None
) -> np.ndarray:
    """Return each value's nearest earlier index where `predicate(earlier, value)` is false, or -1.

    From a skipped index the search follows `jumps`, which defaults to that index's current pointer.
    """
    pointers = np.arange(len(values)) - 1
    active = np.arange(1, len(values))
    jumps = pointers if jumps is None else jumps
    while len(
        active := active.compress(predicate(values[pointers[active]], values[active]))
    ):
        pointers[active] = next_pointers = jumps[pointers[active]]
        active = active[next_pointers >= 0]
    return pointers


def rowwise_isin(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens in matrix `left` that occur in the same row of `right`."""
    row_salts = mix64(np.arange(len(left))).view(np.int64)[:, None]
    mask = pc.is_in(
        (left + row_salts).ravel(), value_set=pa.array((right + row_salts).ravel())
    )
    return mask.to_numpy(zero_copy_only=False).reshape(left.shape)


def sliding_jaccard(
    left: np.ndarray, right: np.ndarray, width: int, size_sums: np.ndarray | None = None
) -> np.ndarray:
    """Compute the row-wise Jaccard similarity of two token matrices per window of `width` columns.

    Passing `size_sums`, the summed sizes of each pair of token sets, saves half of the work.
    """
    union_sizes = sliding_distinct_count(np.stack([left, right], axis=2), width)
    if size_sums is None:
        size_sums = sliding_distinct_count(
            left[..., None], width
        ) + sliding_distinct_count(right[..., None], width)
    return (size_sums - union_sizes) / union_sizes


def sliding_distinct_count(tokens: np.ndarray, width: int) -> np.ndarray:
    """Count distinct tokens per sliding window of columns, each holding `tokens.shape[2]` tokens.

    A token is counted in the windows that contain it but not its previous occurrence. Tokens are
    64-bit hashes or zero-based 32-bit codes, which sort faster.
    """
    num_rows, num_cols, depth = tokens.shape
    col_bits = num_cols.bit_length()
    num_windows = max(num_cols - width + 1, 0)
    if tokens.itemsize < 8 and int(tokens.max(initial=0)).bit_length() + col_bits > 31:
        tokens = tokens.astype(np.int64)
    keys = tokens.reshape(num_rows, num_cols * depth) << col_bits
    keys |= np.arange(num_cols, dtype=keys.dtype).repeat(depth)
    keys.sort()
    next_col = (keys & (1 << col_bits) - 1).astype(np.int32, copy=False) + 1
    keys >>= col_bits
    first_window = np.zeros_like(next_col)
    np.multiply(next_col[:, :-1], keys[:, 1:] == keys[:, :-1], out=first_window[:, 1:])
    np.maximum(first_window, next_col - width, out=first_window)
    row_offsets = (num_cols + 1) * np.arange(num_rows)[:, None]
    num_bins = num_rows * (num_cols + 1)
    increments = np.bincount(
        (row_offsets + first_window).ravel(), minlength=num_bins
    ).reshape(num_rows, num_cols + 1)
    # The cumulative sum includes every token in the columns before a window, so subtract those.
    return increments[:, :num_windows].cumsum(axis=1) - depth * np.arange(num_windows)
