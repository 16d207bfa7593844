"""An FM-index over one shard of word ids, with search vectorized across passages.

Matching statistics follow Ohlebusch, Gog and Kügel (2010): a match is extended to the left by backward search, and
when that fails, it is shortened on the right by moving to the parent LCP interval.
"""

import numpy as np

from tallyforge.llm.words import sizes_to_offsets

SEPARATOR = 0


class WaveletTree:
    """A wavelet tree that answers rank queries over a sequence of symbols.

    Each node splits its symbols into halves of similar total frequency, so frequent symbols have short paths and the
    packed size approaches the entropy of the sequence. A node is identified by its split symbol; 0 denotes a leaf.
    """

    def __init__(self, symbols: np.ndarray, cumulative_counts: np.ndarray):
        """``cumulative_counts[s]`` is the number of symbols less than ``s``. Requires at least two distinct symbols."""
        alphabet_size = len(cumulative_counts) - 1
        self._offsets = np.zeros(alphabet_size, np.int64)
        self._children = np.zeros(2 * alphabet_size, np.int64)
        low = np.array([0])
        high = np.array([alphabet_size])
        slots = np.array([0])
        levels = []
        while len(low):
            sizes = cumulative_counts[high] - cumulative_counts[low]
            nodes = np.clip(
                np.searchsorted(cumulative_counts, cumulative_counts[low] + sizes // 2),
                low + 1,
                high - 1,
            )
            self._children[slots] = nodes
            self._offsets[nodes] = sum(map(len, levels)) + sizes_to_offsets(sizes)[:-1]
            levels.append(goes_right := symbols >= np.repeat(nodes, sizes))

            low = np.append(low, nodes)
            high = np.append(nodes, high)
            slots = np.append(2 * nodes, 2 * nodes + 1)
            is_internal = high - low > 1
            symbols = np.append(symbols[~goes_right], symbols[goes_right])
            symbols = symbols[
                np.repeat(is_internal, cumulative_counts[high] - cumulative_counts[low])
            ]
            low = low[is_internal]
            high = high[is_internal]
            slots = slots[is_internal]

        padding = np.zeros(64 - sum(map(len, levels)) % 64, bool)
        self.bits = np.packbits(
            np.concatenate([*levels, padding]), bitorder="little"
        ).view("<u8")
        self._ones_by_word = sizes_to_offsets(np.bitwise_count(self.bits))
        self._low_bits = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - 1
        self._ones_by_node = self._ones_before(self._offsets)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        ranks = np.empty_like(positions)
        query_indices = np.arange(len(positions))
        nodes = np.full(len(positions), self._children[0])
        while len(query_indices):
            goes_right = symbols >= nodes
            ones = (
                self._ones_before(self._offsets[nodes] + positions)
                - self._ones_by_node[nodes]
            )
            ranks[query_indices] = positions = np.where(
                goes_right, ones, positions - ones
            )
            nodes = self._children[2 * nodes + goes_right]
            active = nodes.nonzero()[0]
            query_indices = query_indices[active]
            symbols = symbols[active]
            positions = positions[active]
            nodes = nodes[active]
        return ranks

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        words = positions >> 6
        return self._ones_by_word[words] + np.bitwise_count(
            self.bits[words] & self._low_bits[positions & 63]
        )


class FmIndex:
    """The Burrows-Wheeler transform of a text, stored in a wavelet tree, together with its LCP interval tree.

    The text is a concatenation of passages of word ids 1, 2, ..., each terminated by ``SEPARATOR``. Neither the text
    nor its suffix array is stored.
    """

    def __init__(self, text: np.ndarray):
        suffix_array, self._shared = _build_suffix_and_lcp_arrays(text)
        self._counts = np.bincount(text)
        self._smaller = sizes_to_offsets(self._counts)
        self.transform = WaveletTree(
            text[suffix_array - 1].astype(np.int32), self._smaller
        )
        self._wider_low = _previous_smaller_indices(self._shared)
        self._wider_high = (
            len(text) - _previous_smaller_indices(self._shared[::-1])[::-1]
        )

    def matching_statistics(self, text: np.ndarray, occurrences: int = 1) -> np.ndarray:
        """Return the length of the longest match starting at each position that is indexed at least ``occurrences`` times.

        ``text`` must use the same layout and word ids as the indexed text. All its passages are processed together.
        """
        match_lengths = np.zeros(len(text), np.int64)
        positions = np.flatnonzero(text == SEPARATOR) - 1
        low = np.zeros_like(positions)
        high = np.full_like(positions, self._smaller[-1])
        length = np.zeros_like(positions)
        while (active := text[positions] != SEPARATOR).any():
            positions = positions[active]
            low = low[active]
            high = high[active]
            length = length[active]
            symbols = text[positions]
            ranks = self.transform.rank(
                np.append(symbols, symbols), np.append(low, high)
            )
            next_low, next_high = self._smaller[symbols] + ranks.reshape(2, -1)
            can_extend = next_high - next_low >= occurrences
            is_too_rare = self._counts[symbols] < occurrences

            boundary = np.where(
                is_too_rare,
                0,
                np.where(self._shared[low] >= self._shared[high], low, high),
            )
            low = np.where(can_extend, next_low, self._wider_low[boundary])
            high = np.where(can_extend, next_high, self._wider_high[boundary])
            match_lengths[positions] = length = np.where(
                can_extend, length + 1, self._shared[boundary]
            )
            positions = positions - (can_extend | is_too_rare)
        return match_lengths


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the longest common prefix (LCP) array with 0 at both ends."""
    # Give each separator a unique rank so that no match crosses a passage boundary.
    ranks = np.where(text == SEPARATOR, np.arange(len(text)), len(text) + text)
    ranks_by_level = [ranks.astype(np.int32)]
    while True:
        span = 2 ** (len(ranks_by_level) - 1)
        keys = ranks << 32
        keys[:-span] += ranks[span:]
        suffix_array = np.argsort(keys)
        keys = keys[suffix_array]
        ranks[suffix_array] = np.cumsum(np.append(False, keys[1:] != keys[:-1]))
        if ranks[suffix_array[-1]] == len(text) - 1:
            break
        ranks_by_level.append(ranks.astype(np.int32))

    lcp = np.zeros(len(text) - 1, np.int32)
    while ranks_by_level:
        ranks = ranks_by_level.pop()
        lcp += (
            ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]
        ) * np.int32(2 ** len(ranks_by_level))
    return suffix_array, np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max()))


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or 0 for zeros. The first value must be zero."""
    previous = np.where(values > 0, np.arange(len(values), dtype=np.int32) - 1, 0)
    active = np.flatnonzero(values)
    while len(active := active[values[previous[active]] >= values[active]]):
        previous[active] = previous[previous[active]]
    return previous
