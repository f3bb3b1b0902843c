"""An FM-index for batched phrase search over one shard's symbols.

Based on Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000).
"""

import numpy as np

from rollcall.llm.arrays import sizes_to_offsets, ranges, mark_run_starts


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. The last symbol must be the only 0.

    Uses prefix doubling. The first pass sorts by as many symbols as fit in one integer. Each later
    pass doubles the prefix length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    bits_per_symbol = max(1, int(symbols.max()).bit_length())
    prefix_len = min(63 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= bits_per_symbol
        keys[: size - offset] |= symbols[offset:]
    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied][sort_order]
        is_run_start = mark_run_starts(keys[sort_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        keys = ranks[suffix_array[tied]] * size + ranks[suffix_array[tied] + prefix_len]
        prefix_len *= 2
    return suffix_array


class BitVector:
    """A bit vector with a cumulative popcount per 64-bit word for constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (
            self._words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)
        ).astype(bool)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[at >> 6] + np.bitwise_count(
            self._words[at >> 6] & mask
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per bit position.

    Each level's nodes are stored contiguously, with the 0 branches first. This is the "wavelet
    matrix" layout of Claude and Navarro (2012), which needs no pointers for any alphabet size.
    """

    def __init__(self, symbols: np.ndarray):
        alphabet_size = int(symbols.max()) + 1
        self._levels = []
        for bit in range((alphabet_size - 1).bit_length()):
            is_one = (symbols & 1 << bit) > 0
            zeros = symbols.compress(~is_one)
            ones = symbols.compress(is_one)
            self._levels.append((BitVector(is_one), len(zeros)))
            symbols = np.concatenate([zeros, ones])
        run_starts = np.flatnonzero(mark_run_starts(symbols))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for bit, (bit_vector, n_zeros) in enumerate(self._levels):
            ones_before = bit_vector.rank(at)
            at = np.where(symbols >> bit & 1, n_zeros + ones_before, at - ones_before)
        return at - self._leaf_starts[symbols]

    def access(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros(len(at), np.int64)
        for bit, (bit_vector, n_zeros) in enumerate(self._levels):
            is_one = bit_vector[at]
            ones_before = bit_vector.rank(at)
            symbols |= is_one.astype(np.int64) << bit
            at = np.where(is_one, n_zeros + ones_before, at - ones_before)
        return symbols, at - self._leaf_starts[symbols]


class FMIndex:
    """A Burrows-Wheeler index of positive symbols, sampling every ``sample_rate``-th position."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        self._size = len(symbols)
        self._smaller = sizes_to_offsets(np.bincount(symbols))
        self._transform = WaveletTree(symbols[suffix_array - 1])
        is_sampled = suffix_array % sample_rate == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and position of every match of ``symbols[start : start + size]``.

        Uses backward search: each symbol narrows the range of matching suffixes.
        """
        in_alphabet = np.isin(symbols, np.flatnonzero(np.diff(self._smaller))[1:])
        phrase_ids = np.arange(len(starts))
        bounds = np.tile([[0], [self._size]], len(starts))
        for step in range(1, sizes.max(initial=0) + 1):
            active = np.flatnonzero(sizes[phrase_ids] >= step)
            positions = (starts + sizes - step)[phrase_ids[active]]
            symbol = symbols[positions] * in_alphabet[positions]
            new_bounds = self._smaller[symbol] + self._transform.rank(
                symbol, bounds[:, active]
            )
            bounds[:, active] = new_bounds * in_alphabet[positions]
            phrase_ids = phrase_ids[bounds[0] < bounds[1]]
            bounds = bounds[:, bounds[0] < bounds[1]]
        counts = bounds[1] - bounds[0]
        return np.repeat(phrase_ids, counts), self._locate(ranges(bounds[0], counts))

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve rows to text positions by applying the LF mapping until a sample is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled[rows]
            samples = self._samples[self._is_sampled.rank(rows[is_sampled])]
            positions[pending[is_sampled]] = samples + steps
            symbols, ranks = self._transform.access(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
