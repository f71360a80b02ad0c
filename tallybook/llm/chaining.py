"""Find approximate matches between two word sequences using seed-chain-align.

An anchor (start, source_start, length) is a span in which the two sequences share seeds.
A corpus has millions of chains, so alignment is vectorised across them, one edit per iteration.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tallybook.llm.arrays import (
    lengths_to_bounds,
    segment_argmax,
    segment_ids,
    batch_slices,
    concat_ranges,
    run_bounds,
)

# Chaining penalty per word skipped in either sequence. Each word in an anchor scores 1.
GAP_COST = 0.25
# An alignment scores 1 per word minus EDIT_COST per edit, so the score rises where more than
# two thirds of the words match. Extension stops once the score falls DROP_OFF below its best
# (X-drop). This allows twelve consecutive edits, the maximum for 50 words at similarity 0.75.
EDIT_COST = 3
DROP_OFF = 30

# Sentinel for a pruned diagonal. It stays negative, and so out of bounds, after advancing one step.
_DROPPED = -2
# Number of word pairs or extension pairs compared per batch.
_PAIR_BATCH_SIZE = 1 << 18

Anchor = tuple[int, int, int]
# The lengths of two prefixes, and their edit distance.
Extension = tuple[int, int, int]


class Alignment(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def similarity(self) -> float:
        return 1 - self.edits / max(
            1, self.end - self.start, self.source_end - self.source_start
        )


class Sequences(NamedTuple):
    """A ragged array of word sequences, one per chain."""

    values: np.ndarray
    bounds: np.ndarray


class FenwickMax:
    """Fenwick tree for O(log n) prefix-maximum queries. Entries can only increase."""

    def __init__(self, size: int, min_value):
        self.tree = [min_value] * (size + 1)

    def raise_to(self, index: int, value) -> None:
        """Update the entry at the 1-based `index` if `value` is larger."""
        while index < len(self.tree):
            self.tree[index] = max(self.tree[index], value)
            index += index & -index

    def maximum(self, count: int):
        best = self.tree[0]
        while count:
            best = max(best, self.tree[count])
            count &= count - 1
        return best


def minimizers(hashes: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """Return the indices of hashes that are the minimum of a sliding `window` within a sequence.

    Two sequences that match over a full window select the same hash from it.
    """
    window_min = hashes.copy()
    for offset in range(1, window):
        np.minimum(window_min[:-offset], hashes[offset:], out=window_min[:-offset])
    starts = concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - window + 1, 0))
    full_window_min = np.zeros_like(hashes)
    full_window_min[starts] = window_min[starts]
    is_minimizer = full_window_min == hashes
    for offset in range(1, window):
        is_minimizer[offset:] |= full_window_min[:-offset] == hashes[offset:]
    return np.flatnonzero(is_minimizer)


def find_chains(anchors: list[Anchor]) -> list[list[Anchor]]:
    """Partition anchors, sorted by start, into collinear chains, highest score first.

    The gap cost is linear, so it splits into one term for the earlier anchor's end and one for the
    later anchor's start. A sweep over one sequence inserts each finished anchor into a Fenwick
    tree indexed by the other, which is then queried for each anchor's best predecessor.
    """
    if len(anchors) == 1:
        return [anchors]
    source_ends = sorted({source_start + length for _, source_start, length in anchors})
    tree = FenwickMax(len(source_ends), (float("-inf"), -1))
    pending = sorted(range(len(anchors)), key=lambda i: -anchors[i][0] - anchors[i][2])
    scores, predecessors = [], []
    for start, source_start, length in anchors:
        while anchors[pending[-1]][0] + anchors[pending[-1]][2] <= start:
            prev_id = pending.pop()
            prev_start, prev_source_start, prev_length = anchors[prev_id]
            adjusted_score = scores[prev_id] + GAP_COST * (
                prev_start + prev_source_start + 2 * prev_length
            )
            tree.raise_to(
                bisect_right(source_ends, prev_source_start + prev_length),
                (adjusted_score, prev_id),
            )
        adjusted_score, best_id = tree.maximum(bisect_right(source_ends, source_start))
        gain = adjusted_score - GAP_COST * (start + source_start)
        scores.append(length + max(0, gain))
        predecessors.append(best_id if gain > 0 else -1)

    chains, visited = [], {-1}
    for anchor_id in sorted(range(len(anchors)), key=lambda i: -scores[i]):
        chain = []
        while anchor_id not in visited:
            visited.add(anchor_id)
            chain.append(anchors[anchor_id])
            anchor_id = predecessors[anchor_id]
        if chain:
            chains.append(chain[::-1])
    return chains


def chain_all(anchors: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Apply `find_chains` to each group of anchors and return the chains' anchors, bounds and groups.

    `anchors` has one anchor per row. No chain crosses a gap whose cost is at least the total score
    of all preceding anchors. Most anchors are isolated by such gaps and can skip the sweep.
    """
    start, _, length = anchors.T
    group_ids = segment_ids(bounds)
    prefix_scores = lengths_to_bounds(length)
    prefix_scores = prefix_scores[:-1] - prefix_scores[bounds[group_ids]]
    is_break = GAP_COST * (np.diff(start, prepend=0) - prefix_scores) >= prefix_scores
    cluster_bounds = run_bounds(group_ids, np.cumsum(is_break))
    cluster_starts = cluster_bounds[:-1]
    cluster_ends = cluster_bounds[1:]
    has_multiple = cluster_ends - cluster_starts > 1
    chained_anchors = []
    chain_sizes = []
    chain_origins = []
    for cluster_start, cluster_end in zip(
        cluster_starts[has_multiple].tolist(), cluster_ends[has_multiple].tolist()
    ):
        for chain in find_chains(anchors[cluster_start:cluster_end].tolist()):
            chained_anchors += chain
            chain_sizes.append(len(chain))
            chain_origins.append(cluster_start)
    singletons = cluster_starts[~has_multiple]
    return (
        np.vstack(
            [anchors[singletons], np.array(chained_anchors, np.int64).reshape(-1, 3)]
        ),
        lengths_to_bounds(
            np.append(np.ones_like(singletons), np.array(chain_sizes, np.int64))
        ),
        np.append(group_ids[singletons], group_ids[chain_origins]),
    )


def align(
    words: Sequence,
    source: Sequence,
    chain: list[Anchor],
    min_words: int = 0,
    min_similarity: float = 0.0,
) -> Iterator[Alignment]:
    """Run `align_all` on a single chain and return its alignments."""
    sequences = (
        Sequences(np.array(list(seq)), lengths_to_bounds([len(seq)]))
        for seq in (words, source)
    )
    anchors = np.array(chain, np.int64).reshape(-1, 3)
    _, alignments = align_all(
        *sequences, anchors, lengths_to_bounds([len(chain)]), min_words, min_similarity
    )
    return map(Alignment._make, alignments.T.tolist())


def align_all(
    words: Sequences,
    source: Sequences,
    anchors: np.ndarray,
    bounds: np.ndarray,
    min_words: int,
    min_similarity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Align each sequence pair word by word along its chain, extending past both ends.

    An alignment is split where the sequences diverge too much between two anchors. If the
    best-scoring alignment fails `min_words` or `min_similarity`, alternative endpoints are tried,
    and it is dropped if none qualify. Returns the chain index of each alignment and an array with
    one row per `Alignment` field.
    """
    chain_ids = segment_ids(bounds)
    anchor_end = anchors[:, 0] + anchors[:, 2]
    alignments = np.zeros((len(Alignment._fields), len(anchors)), np.int64)
    covered_end = np.zeros(len(bounds) - 1, np.int64)
    is_accepted = np.zeros(len(anchors), bool)
    pending, batch_size = np.arange(len(anchors)), 1
    # One alignment usually covers the rest of its chain. If not, try twice as many anchors each round.
    while len(pending):
        in_batch = (
            np.arange(len(pending))
            - np.searchsorted(chain_ids[pending], chain_ids[pending])
            < batch_size
        )
        batch = pending[in_batch]
        pending = pending[~in_batch]
        batch_size = 2 * batch_size
        start, source_start, _ = anchors[batch].T
        extensions = _compute_extensions(
            _split_flanks(words, chain_ids[batch], start),
            _split_flanks(source, chain_ids[batch], source_start),
        )
        left, right = _select_best_extensions(*extensions, min_words, min_similarity)
        alignments[:2, batch] = start - left[0], start + right[0]
        alignments[2:, batch] = (
            source_start - left[1],
            source_start + right[1],
            left[2] + right[2],
        )
        for anchor_id in batch[
            _meets_thresholds(left + right, min_words, min_similarity)
        ].tolist():
            if anchor_end[anchor_id] > covered_end[chain_ids[anchor_id]]:
                covered_end[chain_ids[anchor_id]] = max(
                    covered_end[chain_ids[anchor_id]], alignments[1, anchor_id]
                )
                is_accepted[anchor_id] = True
        pending = pending[anchor_end[pending] > covered_end[chain_ids[pending]]]
    return chain_ids[is_accepted], alignments[:, is_accepted]


def similarities(
    length: np.ndarray, source_length: np.ndarray, edits: np.ndarray
) -> np.ndarray:
    return 1 - edits / np.maximum(length, source_length).clip(1)


def extend(words: Sequence, source: Sequence) -> Extension:
    """Return the lengths and edit distance of the best-scoring pair of prefixes."""
    sequences = (
        (np.array(list(seq)), *np.array([[0], [len(seq)]])) for seq in (words, source)
    )
    extensions, _ = _compute_extensions(*sequences)
    return tuple(extensions[:, _score(extensions).argmax()].tolist())


def _score(extensions: np.ndarray) -> np.ndarray:
    length, source_length, edits = extensions
    return (length + source_length) / 2 - EDIT_COST * edits


def _meets_thresholds(
    extensions: np.ndarray, min_words: int, min_similarity: float
) -> np.ndarray:
    return (extensions[0] >= min_words) & (similarities(*extensions) >= min_similarity)


def _split_flanks(
    sequences: Sequences, sequence_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return values, starts and sizes of the flanks at `offsets`: all left (reversed), then all right."""
    values, bounds = sequences
    positions = bounds[sequence_ids] + offsets
    starts = (2 * len(values) - positions, positions)
    sizes = (offsets, bounds[sequence_ids + 1] - positions)
    return np.append(values, values[::-1]), np.append(*starts), np.append(*sizes)


def _select_best_extensions(
    extensions: np.ndarray, bounds: np.ndarray, min_words: int, min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select the best left/right extension pair that meets both thresholds, or else the best overall.

    An alternative pair may have twice the edits of the best-scoring pair, plus two for each extra
    matching word after the first. This prevents one coincidental word match from extending a short
    exact duplicate past the length threshold.
    """
    left, right = segment_argmax(_score(extensions), bounds).reshape(2, -1)
    best = extensions[:, left] + extensions[:, right]
    starts = bounds[:-1].reshape(2, -1)
    counts = np.diff(bounds).reshape(2, -1)

    def count_matches(totals: np.ndarray) -> np.ndarray:
        return np.maximum(totals[0], totals[1]) - totals[2]

    failing = np.flatnonzero(~_meets_thresholds(best, min_words, min_similarity))
    all_left_ids = concat_ranges(starts[0, failing], counts[0, failing])
    left_anchor_ids = failing.repeat(counts[0, failing])
    best_scores = np.full(len(left), -np.inf)
    for batch in batch_slices(counts[1, left_anchor_ids], _PAIR_BATCH_SIZE):
        sizes = counts[1, left_anchor_ids[batch]]
        anchor_ids = left_anchor_ids[batch].repeat(sizes)
        left_ids = all_left_ids[batch].repeat(sizes)
        right_ids = concat_ranges(starts[1, left_anchor_ids[batch]], sizes)
        totals = extensions[:, left_ids] + extensions[:, right_ids]
        extra_matches = count_matches(totals) - count_matches(best)[anchor_ids]
        scores = _score(totals)
        within_budget = totals[2] <= 2 * (
            best[2, anchor_ids] + (extra_matches - 1).clip(0)
        )
        is_valid = within_budget & _meets_thresholds(totals, min_words, min_similarity)
        improved = np.flatnonzero(is_valid & (scores > best_scores[anchor_ids]))
        improved = improved[
            segment_argmax(scores[improved], run_bounds(anchor_ids[improved]))
        ]
        updated = anchor_ids[improved]
        left[updated], right[updated], best_scores[updated] = (
            left_ids[improved],
            right_ids[improved],
            scores[improved],
        )
    return extensions[:, left], extensions[:, right]


def _compute_extensions(
    words: tuple[np.ndarray, ...], source: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the empty extension and, for each edit count, the longest one that ends in a match.

    Takes the values, starts and sizes of many sequence pairs, and returns one column per
    `Extension` along with the bounds for each pair. For each edit count, tracks the
    furthest-reaching point on every unpruned diagonal (Zhang et al., "A Greedy Algorithm for
    Aligning DNA Sequences", 2000).
    """
    (values, start, size), (source_values, source_start, source_size) = words, source
    pair_ids, edits = np.arange(len(start)), 0
    results = [np.vstack([pair_ids, np.zeros((3, len(pair_ids)), np.int64)])]
    best_scores = np.zeros(len(pair_ids))
    # Each pair's wavefront spans `width` diagonals from `min_diagonal`; `pos` is the word offset on each.
    pos = np.zeros_like(pair_ids)
    min_diagonal = np.zeros_like(pair_ids)
    width = np.ones_like(pair_ids)
    while len(pair_ids):
        cell_pairs = pair_ids.repeat(width)
        source_pos = pos - concat_ranges(min_diagonal, width)
        remaining = np.minimum(
            size[cell_pairs] - pos, source_size[cell_pairs] - source_pos
        )
        in_bounds = (pos | source_pos | remaining) >= 0
        extendable = np.flatnonzero(in_bounds & (remaining > 0))
        indices = (start[cell_pairs] + pos)[extendable]
        source_indices = (source_start[cell_pairs] + source_pos)[extendable]
        matches = np.flatnonzero(values[indices] == source_values[source_indices])
        advanced = extendable[matches]
        steps = _common_prefix_lengths(
            values,
            source_values,
            indices[matches],
            source_indices[matches],
            remaining[advanced],
        )
        pos[advanced] += steps
        source_pos[advanced] += steps
        cutoff = 2 * (best_scores[pair_ids] - DROP_OFF + EDIT_COST * edits)
        is_active = in_bounds & (pos + source_pos >= cutoff.repeat(width))
        if len(advanced := advanced[is_active[advanced]]):
            advanced = advanced[
                segment_argmax(
                    pos[advanced] + source_pos[advanced],
                    run_bounds(cell_pairs[advanced]),
                )
            ]
            furthest = (
                pos[advanced],
                source_pos[advanced],
                np.full(len(advanced), edits),
            )
            best_scores[cell_pairs[advanced]] = np.maximum(
                best_scores[cell_pairs[advanced]], _score(furthest)
            )
            results.append(np.array([cell_pairs[advanced], *furthest]))

        cells = np.flatnonzero(is_active)
        bounds = run_bounds(cell_pairs[cells])
        first = cells[bounds[:-1]]
        last = cells[bounds[1:] - 1]
        pair_ids = cell_pairs[first]
        min_diagonal = pos[first] - source_pos[first] - 1
        width = last - first + 3
        wavefront_bounds = lengths_to_bounds(width)
        padded = np.full(wavefront_bounds[-1] + 2, _DROPPED)
        padded[cells + (wavefront_bounds[:-1] + 2 - first).repeat(np.diff(bounds))] = (
            pos[cells]
        )
        pos = np.maximum(np.maximum(padded[:-2], padded[1:-1]) + 1, padded[2:])
        edits = edits + 1
    extensions = np.hstack(results)
    extensions = extensions[:, np.argsort(extensions[0], kind="stable")]
    return extensions[1:], run_bounds(extensions[0])


def _common_prefix_lengths(
    words: np.ndarray,
    source: np.ndarray,
    pos: np.ndarray,
    source_pos: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length at each pair of positions, capped at `max_lengths`.

    Assumes the words at the starting positions already match.
    """
    lengths = np.ones_like(max_lengths)
    active = np.flatnonzero(max_lengths > 1)
    stride = 2
    while len(active):
        offsets = lengths[active, None] + np.arange(stride)
        next_words = words.take(pos[active, None] + offsets, mode="clip")
        is_equal = next_words == source.take(
            source_pos[active, None] + offsets, mode="clip"
        )
        all_equal = is_equal.all(axis=1)
        lengths[active] += np.where(all_equal, stride, is_equal.argmin(axis=1))
        active = active[all_equal & (lengths[active] < max_lengths[active])]
        stride = min(8 * stride, 1 + _PAIR_BATCH_SIZE // max(1, len(active)))
    return np.minimum(lengths, max_lengths)
