"""Vectorized detection of periodic runs in tiles of words, within a single task.

An *octave* ``P`` is a power of two that covers the periods in ``[P, 2P)``. For a period ``q``, a
*stretch* is a range of positions where ``words[i] == words[i + q]``. A run of period ``q`` is a
maximal stretch plus the ``q`` words that follow it.

A run's stretch is too long to fit between two of an octave's evenly spaced *boundaries*, so
computing the forward and backward Z-functions at each boundary finds every run, as in Main and
Lorentz, "An O(n log n) algorithm for finding all repetitions in a string" (1984). The scan from
each boundary is limited to a few periods, which allows tiles to be processed independently.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rollcall.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    ranges,
    mark_run_starts,
)

# Minimum tile length in octaves, excluding overlap. This limits the overlap to about a third.
_OCTAVES_PER_TILE = 16


@dataclass(frozen=True)
class Octave:
    """The period range ``[first, 2 * first)``, for runs of at least ``min_length`` words."""

    first: int
    min_length: int

    def shortest_stretch(self, periods: np.ndarray) -> np.ndarray:
        """Return the minimum stretch length for each period. A run spans at least two periods."""
        return np.maximum(periods, self.min_length - periods)

    @property
    def spacing(self) -> int:
        """The distance between boundaries: the minimum stretch length over all periods."""
        best_period = np.clip(self.min_length // 2, self.first, 2 * self.first - 1)
        return int(self.shortest_stretch(best_period))

    @property
    def reach(self) -> int:
        """The scan distance from a boundary, long enough to confirm that a stretch forms a run."""
        return max(2 * self.first, self.min_length)


@dataclass(frozen=True)
class Tiles:
    """The tiles of one octave, stored as offsets into a word array.

    Each tile belongs to sequence ``owner`` and reads the words in ``[low, high)``. Its boundaries
    lie in ``[start, stop)``; the remaining words overlap with adjacent tiles.
    """

    octave: Octave
    owner: np.ndarray
    low: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    high: np.ndarray

    @classmethod
    def over(
        cls,
        seq_starts: np.ndarray,
        seq_ends: np.ndarray,
        octave: Octave,
        tile_words: int,
    ) -> "Tiles":
        """Build tiles for every sequence long enough to contain a run in this octave."""
        spacing = octave.spacing
        sizes = seq_ends - seq_starts
        width = (
            -(-max(tile_words, _OCTAVES_PER_TILE * octave.first) // spacing) * spacing
        )
        is_long_enough = sizes >= max(octave.min_length, 2 * octave.first)
        counts = -(-(sizes - octave.first) // width) * is_long_enough
        seq_ids = offsets_to_segment_ids(sizes_to_offsets(counts))
        start = seq_starts[seq_ids] + ranges(np.zeros_like(counts), counts) * width
        stop = np.minimum(start + width, seq_ends[seq_ids] - octave.first)
        low = np.maximum(start - octave.reach, seq_starts[seq_ids])
        high = np.minimum(stop + 2 * octave.first + octave.reach, seq_ends[seq_ids])
        return cls(octave, seq_ids, low, start, stop, high)


def find_run_fragments(words: np.ndarray, tiles: Tiles) -> tuple[np.ndarray, ...]:
    """Return ``tile, period, start, end`` for each fragment of a run's stretch.

    ``period`` is the run's smallest period. A run's fragments overlap or are adjacent, and together
    cover its stretch.
    """
    octave = tiles.octave
    counts = -(-(tiles.stop - tiles.start) // octave.spacing)
    tile = offsets_to_segment_ids(sizes_to_offsets(counts))
    boundary = (
        tiles.start[tile] + ranges(np.zeros_like(counts), counts) * octave.spacing
    )
    high = np.minimum(boundary + 2 * octave.first + octave.reach, tiles.high[tile])
    boundary_idx, period = _find_word_recurrences(
        words, boundary, high, octave.first, 2 * octave.first
    )
    tile = tile[boundary_idx]
    boundary = boundary[boundary_idx]
    high = high[boundary_idx]

    low = np.maximum(boundary - octave.reach, tiles.low[tile])
    last = len(words) - 1
    end = boundary + compute_z_values(words, boundary, boundary + period, high)
    reversed_args = (
        (last - boundary)[::-1],
        (last - boundary - period)[::-1],
        (last + 1 - low)[::-1],
    )
    start = boundary + 1 - compute_z_values(words[::-1], *reversed_args)[::-1]

    run_idx = np.flatnonzero(end - start >= octave.shortest_stretch(period))
    run_idx = run_idx[
        _is_primitive(words, boundary[run_idx], period[run_idx], high[run_idx], octave)
    ]
    return _merge_tile_fragments(
        tile[run_idx], period[run_idx], start[run_idx], end[run_idx]
    )


def compute_z_values(
    words: np.ndarray, boundary: np.ndarray, positions: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return the common prefix lengths of the text at ``positions`` and ``boundary``, up to ``end``.

    Inputs must be sorted by boundary, then by position, and each pair's first words must match. All
    matches are extended together, doubling in length each round. Overlapping matches are derived
    from one another without comparison, so a round is roughly linear in the total tile length, even
    for highly repetitive text.
    """
    z_values = np.empty(len(positions), np.int64)
    active = np.arange(len(positions))
    prefix_len = 1
    while len(active):
        resolved, lengths = _resolve_from_z_boxes(
            words, boundary[active], positions[active], end[active], prefix_len
        )
        z_values[active[resolved]] = lengths
        active = np.delete(active, resolved)
        left = boundary[active] + prefix_len
        right = positions[active] + prefix_len
        n_matched = _window_prefix_length(
            words, left, right, end[active] - np.maximum(left, right), prefix_len
        )
        z_values[active] = prefix_len + n_matched
        active = active[n_matched == prefix_len]
        prefix_len = 2 * prefix_len
    return z_values


def _resolve_from_z_boxes(
    words: np.ndarray,
    boundary: np.ndarray,
    positions: np.ndarray,
    end: np.ndarray,
    prefix_len: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lengths of the matches that can be resolved without comparing them.

    Every match has at least ``prefix_len`` words. Matches that overlap by at least half lie in a
    periodic *box* whose period is the gap between them, and the text at the boundary has a prefix
    with the same period. Each such match stops at the end of the box or of that prefix, whichever
    comes first. Only the match for which the two coincide can extend further.
    """
    gaps = np.diff(positions)
    overlaps_next = (2 * gaps <= prefix_len) & (boundary[1:] == boundary[:-1])
    edges = np.flatnonzero(np.diff(overlaps_next, prepend=False, append=False))
    first, last = edges[::2], edges[1::2]
    period = gaps[first]
    origin = boundary[first]
    limit = end[first]
    box_end = positions[last] + _common_prefix_length(
        words, positions[last] - period, positions[last], limit - positions[last]
    )
    max_length = np.minimum(limit - origin, box_end - positions[first] + 1) - period
    periodic_len = period + _common_prefix_length(
        words, origin, origin + period, max_length
    )
    sizes = last - first + 1
    match_idx = ranges(first, sizes)
    to_box_end = np.repeat(box_end, sizes) - positions[match_idx]
    periodic_len = np.repeat(periodic_len, sizes)
    is_resolved = to_box_end != periodic_len
    return match_idx[is_resolved], np.minimum(to_box_end, periodic_len)[is_resolved]


def _common_prefix_length(
    words: np.ndarray, left: np.ndarray, right: np.ndarray, max_length: np.ndarray
) -> np.ndarray:
    """Return the common prefix length at each pair of offsets, capped at ``max_length``."""
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    width = 8
    while len(active):
        offset = lengths[active]
        remaining = max_length[active] - offset
        n_matched = _window_prefix_length(
            words, left[active] + offset, right[active] + offset, remaining, width
        )
        lengths[active] += n_matched
        active = active[n_matched == width]
        width = 2 * width
    return lengths


def _window_prefix_length(
    words: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_length: np.ndarray,
    width: int,
) -> np.ndarray:
    """Like ``_common_prefix_length``, but compare only the next ``width`` words."""
    is_mismatch = _gather_windows(words, left, width) != _gather_windows(
        words, right, width
    )
    first = is_mismatch.argmax(axis=1)
    return np.minimum(
        np.where(is_mismatch[np.arange(len(first)), first], first, width), max_length
    )


def _gather_windows(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a row of ``width`` words for each start. Values past the last word are padding."""
    pad_size = starts.max(initial=0) + width - len(words)
    padded = np.pad(words, (0, pad_size)) if pad_size > 0 else words
    return sliding_window_view(padded, width)[starts]


def _find_word_recurrences(
    words: np.ndarray,
    boundary: np.ndarray,
    end: np.ndarray,
    lag_start: int,
    lag_stop: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the boundary index and lag of each boundary word repeat in ``[lag_start, lag_stop)``."""
    is_match = (
        _gather_windows(words, boundary + lag_start, lag_stop - lag_start)
        == words[boundary, None]
    )
    boundary_idx, offset = np.divmod(np.flatnonzero(is_match), lag_stop - lag_start)
    in_bounds = boundary[boundary_idx] + lag_start + offset < end[boundary_idx]
    return boundary_idx[in_bounds], lag_start + offset[in_bounds]


def _is_primitive(
    words: np.ndarray,
    boundary: np.ndarray,
    period: np.ndarray,
    end: np.ndarray,
    octave: Octave,
) -> np.ndarray:
    """Check that the ``period`` words at each boundary are not a repetition of a shorter sequence.

    Their smallest period is the first lag at which the Z-function match reaches their end.
    """
    is_first = mark_run_starts(boundary)
    rank = np.cumsum(is_first) - 1
    origins = boundary[is_first]
    end = end[is_first]
    origin_idx, lag = _find_word_recurrences(words, origins, end, 1, 2 * octave.first)
    match_end = lag + compute_z_values(
        words, origins[origin_idx], origins[origin_idx] + lag, end[origin_idx]
    )
    running_max = np.maximum.accumulate(origin_idx * (len(words) + 1) + match_end)
    min_period = lag[np.searchsorted(running_max, rank * (len(words) + 1) + period)]
    return (min_period == period) | (period % min_period != 0)


def _merge_tile_fragments(
    tile: np.ndarray, period: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge fragments of the same stretch found at consecutive boundaries within a tile."""
    order = np.lexsort((end, start, period, tile))
    tile = tile[order]
    period = period[order]
    start = start[order]
    end = end[order]
    is_first = mark_run_starts(tile) | mark_run_starts(period)
    is_first[1:] |= start[1:] > end[:-1]
    return tile[is_first], period[is_first], start[is_first], end[np.roll(is_first, -1)]
