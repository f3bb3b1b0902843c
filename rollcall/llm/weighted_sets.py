"""MinHash and similarity helpers for weighted sets (sorted unique 64-bit keys, weights > 0)."""

import numpy as np

from rollcall.llm.arrays import mix

# Process keys in chunks so that their random numbers fit in the CPU cache.
_KEYS_PER_CHUNK = 128


def compute_weighted_minhash(
    keys: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute a weighted MinHash signature of ``n_samples`` hashes.

    Two sets agree on each hash with probability equal to their weighted Jaccard similarity.

    Implements Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). The
    five uniform variates per key and sample are derived by hashing the key, so sampling is
    deterministic across tasks.
    """
    multipliers = mix(np.arange(1, 5 * n_samples + 1, dtype=np.uint64)) | np.uint64(1)
    multipliers = multipliers.reshape(5, n_samples, 1)
    log_weights = np.log(weights).astype(np.float32)
    samples = np.arange(n_samples)
    min_ranks = np.full(n_samples, np.inf, np.float32)
    signature = np.zeros(n_samples, np.uint64)
    for start in range(0, len(keys), _KEYS_PER_CHUNK):
        chunk = slice(start, start + _KEYS_PER_CHUNK)
        bits = (multipliers * keys[chunk] >> np.uint64(41)).astype(np.int32)
        uniform = (bits.astype(np.float32) + 0.5) * 2.0**-23
        step = -np.log(uniform[0] * uniform[1])
        scale = -np.log(uniform[2] * uniform[3])
        level = np.floor(log_weights[chunk] / step + uniform[4])
        rank = np.log(scale) - step * (level - uniform[4] + 1)
        min_idx = rank.argmin(axis=1)
        is_lower = rank[samples, min_idx] < min_ranks
        sampled = keys[chunk][min_idx] + level[samples, min_idx].astype(np.int64).view(
            np.uint64
        )
        min_ranks[is_lower], signature[is_lower] = (
            rank[samples, min_idx][is_lower],
            sampled[is_lower],
        )
    return mix(signature ^ multipliers[0, :, 0])


def compute_band_keys(
    keys: np.ndarray, weights: np.ndarray, n_bands: int, band_size: int
) -> np.ndarray:
    """Compute one signed hash per LSH band of ``band_size`` MinHash values."""
    signature = compute_weighted_minhash(keys, weights, n_bands * band_size)
    return signature.reshape(n_bands, band_size).sum(axis=1).view(np.int64)


def build_parity_bitmap(keys: np.ndarray, n_words: int) -> np.ndarray:
    """Build a bitmap of ``n_words`` 64-bit words in which each key toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference. See Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins" (2020).
    """
    bit_counts = np.bincount(
        (keys % np.uint64(64 * n_words)).astype(np.int64), minlength=64 * n_words
    )
    return np.packbits(bit_counts & 1).view(np.int64)


def compute_intersection_weight(
    keys: np.ndarray,
    weights: np.ndarray,
    other_keys: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Sum the minimum weight of each key present in both sets. Neither set may be empty."""
    indices = np.searchsorted(other_keys, keys).clip(max=len(other_keys) - 1)
    min_weights = np.minimum(weights, other_weights[indices])
    return float(min_weights.sum(where=other_keys[indices] == keys, dtype=np.float64))
