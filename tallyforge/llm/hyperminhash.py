"""HyperMinHash sketches of shingle sets (Yu and Weber, 2020).

Each shingle is hashed into one of 256 buckets, and each bucket stores its minimum hash as a compact floating-point
number: five bits for the leading-zero count and ten for the mantissa. The sixteenth bit flags an empty bucket, which
is densified from a non-empty one so that LSH bands are as selective for short texts as for long ones.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from tallyforge.llm.words import TokenizedTexts, mix64, rolling_hashes

BUCKET_BITS, MANTISSA_BITS, MOST_ZEROS = 8, 10, 31
NUM_BUCKETS = 2**BUCKET_BITS
REGISTER_DTYPE = np.dtype("<u2")
DENSIFIED_FLAG = 2**15


def hash_shingles(texts: Sequence[bytes], length: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``length``-word shingles, after ASCII lowercasing.

    A text with fewer than ``length`` words has one shingle, and a text with no words has none.
    """
    words = TokenizedTexts([text.lower() for text in texts])
    word_hashes = words.hashes()
    shingle_hashes = rolling_hashes(word_hashes, length)

    def get_distinct_hashes(start: int, stop: int) -> np.ndarray:
        if stop - start < length:
            return rolling_hashes(word_hashes[start:stop], stop - start)
        sorted_hashes = np.sort(shingle_hashes[start : stop - length + 1])
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    return [
        get_distinct_hashes(start, stop)
        for start, stop in pairwise(words.bounds.tolist())
    ]


def compute_sketches(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of registers for each sorted set of hashes."""
    hashes = np.concatenate(hash_sets)
    sizes = np.array(list(map(len, hash_sets)))
    flat_indices = np.repeat(np.arange(len(hash_sets)) * NUM_BUCKETS, sizes) + (
        hashes >> (64 - BUCKET_BITS)
    ).astype(np.int64)
    bucket_starts = np.flatnonzero(np.diff(flat_indices, prepend=-1))
    min_hashes = np.zeros((len(hash_sets), NUM_BUCKETS), np.uint64)
    is_filled = np.zeros((len(hash_sets), NUM_BUCKETS), bool)
    (
        min_hashes.flat[flat_indices[bucket_starts]],
        is_filled.flat[flat_indices[bucket_starts]],
    ) = (hashes[bucket_starts], True)

    fraction, exponent = np.frexp(((min_hashes << BUCKET_BITS) >> 11 | 1) / 2**53)
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int64)
    registers = (np.minimum(-exponent, MOST_ZEROS) << MANTISSA_BITS | mantissa).astype(
        REGISTER_DTYPE
    )

    # Densification: each empty bucket follows its own probe sequence, which is the same for all sets.
    rows, buckets = np.nonzero(~is_filled & (sizes > 0)[:, None])
    strides = (
        mix64(np.arange(1, NUM_BUCKETS + 1, dtype=np.uint64)) % NUM_BUCKETS | 1
    ).astype(np.int64)
    permutation = np.argsort(
        mix64(np.arange(NUM_BUCKETS, 2 * NUM_BUCKETS, dtype=np.uint64))
    )
    for attempt in range(NUM_BUCKETS):
        if not len(rows):
            break
        probed_buckets = permutation[
            (buckets + attempt * strides[buckets]) % NUM_BUCKETS
        ]
        is_hit = is_filled[rows, probed_buckets]
        fill_values = mix64(
            min_hashes[rows[is_hit], probed_buckets[is_hit]]
            + buckets[is_hit].astype(np.uint64)
        )
        registers[rows[is_hit], buckets[is_hit]] = (
            fill_values.astype(REGISTER_DTYPE) | DENSIFIED_FLAG
        )
        rows, buckets = rows[~is_hit], buckets[~is_hit]
    return registers


class SketchBatch:
    """A batch of serialized sketches with their set cardinalities. All sets must be non-empty."""

    def __init__(self, registers: Sequence[bytes], sizes: np.ndarray):
        self._registers = np.frombuffer(b"".join(registers), REGISTER_DTYPE).reshape(
            -1, NUM_BUCKETS
        )
        self._filled = np.packbits(self._registers < DENSIFIED_FLAG, axis=1).view(
            np.uint64
        )
        # Probability that a bucket's minimum hash has 0, 1, 2, ... leading zeros, given the set's cardinality.
        self._zero_chances = np.diff(
            np.exp(-np.outer(sizes / NUM_BUCKETS, 0.5 ** np.arange(MOST_ZEROS + 2))),
            axis=1,
        )

    def jaccard(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities as the fraction of matching registers, corrected for expected collisions."""
        equal_bits = np.packbits(
            self._registers[candidates] == self._registers[query], axis=1
        ).view(np.uint64)
        num_matches = np.bitwise_count(equal_bits & self._filled[query]).sum(axis=1)
        num_filled = np.bitwise_count(
            self._filled[candidates] | self._filled[query]
        ).sum(axis=1)
        expected_collisions = (
            self._zero_chances[candidates]
            @ self._zero_chances[query]
            * (NUM_BUCKETS / 2**MANTISSA_BITS)
        )
        return (num_matches - expected_collisions) / num_filled
