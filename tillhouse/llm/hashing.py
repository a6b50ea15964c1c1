"""Vectorized XXH64 for short byte strings, several times faster than hashing them one by one."""

import numpy as np
import xxhash

from tillhouse.llm.arrays import read_uint64_windows

# The five primes of the XXH64 specification.
_PRIME64_1 = 0x9E3779B185EBCA87
_PRIME64_2 = 0xC2B2AE3D27D4EB4F
_PRIME64_3 = 0x165667B19E3779F9
_PRIME64_4 = 0x85EBCA77C2B2AE63
_PRIME64_5 = 0x27D4EB2F165667C5

# Inputs at least this long need XXH64's stripe stage, so they fall back to the xxhash library.
_STRIPE_BYTES = 32


def xxh64(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 hash of each slice `data[start:end]`."""
    lengths = ends - starts
    lanes = read_uint64_windows(np.pad(data, (0, _STRIPE_BYTES))).view("<u8")
    state = lengths.astype(np.uint64) + seed + _PRIME64_5
    for offset in (0, 8, 16):
        lane = _rotate_left(lanes[starts + offset] * _PRIME64_2, 31) * _PRIME64_1
        state = np.where(
            lengths >= offset + 8,
            _rotate_left(state ^ lane, 27) * _PRIME64_1 + _PRIME64_4,
            state,
        )
    half_lane = (lanes[starts + (lengths & -8)] & 0xFFFFFFFF) * _PRIME64_1
    state = np.where(
        lengths & 4,
        _rotate_left(state ^ half_lane, 23) * _PRIME64_2 + _PRIME64_3,
        state,
    )
    tail = lanes[starts + (lengths & -4)]
    for offset in range(3):
        byte = (tail >> 8 * offset & 0xFF) * _PRIME64_5
        state = np.where(
            lengths & 3 > offset, _rotate_left(state ^ byte, 11) * _PRIME64_1, state
        )
    for shift, prime in ((33, _PRIME64_2), (29, _PRIME64_3)):
        state = (state ^ state >> shift) * prime
    state ^= state >> 32

    long_indices = np.flatnonzero(lengths >= _STRIPE_BYTES)
    raw_bytes = data.tobytes()
    slices = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    state[long_indices] = [
        xxhash.xxh64_intdigest(raw_bytes[start:end], seed) for start, end in slices
    ]
    return state


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
