"""A suffix array over one shard of word IDs, with vectorized multi-pattern search."""

import numpy as np

from tallybook.llm.arrays import run_bounds

# Sentinels: GAP marks a position in the shard that no match can cross; STOP ends each pattern.
GAP, STOP = 0, -1


class SuffixArray:
    """The sorted suffixes of `text`, each terminated by the next GAP. `text` must end with GAP.

    Each pattern is identified by its start offset in `patterns` and runs to the next STOP.
    """

    def __init__(self, text: np.ndarray):
        self.text = text
        self.suffixes = _sort_suffixes(text)

    def longest(
        self, patterns: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and one text position of each pattern's longest matching prefix."""
        if not len(self.suffixes):
            return np.zeros_like(starts), np.zeros_like(starts)
        rank, low_lcp, high_lcp = self._bisect(
            patterns, starts, np.full(len(starts), len(patterns))
        )
        best_rank = np.where(low_lcp > high_lcp, rank - 1, rank).clip(
            max=len(self.suffixes) - 1
        )
        return np.maximum(low_lcp, high_lcp), self.suffixes[best_rank]

    def occurrences(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first rank and count of the suffixes starting with each pattern's prefix."""
        first, _, _ = self._bisect(patterns, starts, lengths)
        end, _, _ = self._bisect(patterns, starts, lengths, after_equals=True)
        return first, end - first

    def agreement(
        self,
        positions: np.ndarray,
        patterns: np.ndarray,
        starts: np.ndarray,
        known_lcp: np.ndarray,
        max_lengths: np.ndarray,
    ) -> np.ndarray:
        """Return each pattern's longest common prefix (LCP) length with the text at `positions`.

        Comparison resumes after `known_lcp` words and stops at `max_lengths`.
        """
        lcp = known_lcp.copy()
        active = np.flatnonzero(known_lcp < max_lengths)
        while len(active):
            offsets = lcp[active]
            active = active[
                self.text[positions[active] + offsets]
                == patterns[starts[active] + offsets]
            ]
            lcp[active] += 1
            active = active[lcp[active] < max_lengths[active]]
        return lcp

    def _bisect(
        self,
        patterns: np.ndarray,
        starts: np.ndarray,
        max_lengths: np.ndarray,
        after_equals: bool = False,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each pattern's insertion rank and its LCP lengths with both neighbouring suffixes.

        Only the first `max_lengths` words are compared. The prefix a pattern shares with both ends
        of its search interval is not compared again (Manber and Myers, "Suffix Arrays: A New Method
        for On-Line String Searches", 1993).
        """
        low = np.zeros_like(starts)
        high = np.full(len(starts), len(self.suffixes))
        low_lcp = np.zeros_like(starts)
        high_lcp = np.zeros_like(starts)
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            positions = self.suffixes[mid]
            start = starts[active]
            known_lcp = np.minimum(low_lcp[active], high_lcp[active])
            lcp = self.agreement(
                positions, patterns, start, known_lcp, max_lengths[active]
            )
            suffix_is_smaller = self.text[positions + lcp] < patterns[start + lcp]
            go_right = np.where(
                lcp == max_lengths[active], after_equals, suffix_is_smaller
            )
            low[active[go_right]], low_lcp[active[go_right]] = (
                mid[go_right] + 1,
                lcp[go_right],
            )
            high[active[~go_right]], high_lcp[active[~go_right]] = (
                mid[~go_right],
                lcp[~go_right],
            )
        return low, low_lcp, high_lcp


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling: each pass re-sorts tied suffixes on twice as many words.

    Each GAP has a unique rank below all words, so ties never extend past a GAP.
    """
    gaps = np.flatnonzero(text == GAP)
    suffixes = np.flatnonzero(text != GAP)
    ranks = text.astype(np.int64) + len(gaps)
    ranks[gaps] = np.arange(len(gaps))
    tied, prefix_length = np.arange(len(suffixes)), 1
    while len(tied):
        tied_suffixes = suffixes[tied]
        keys = ranks[tied_suffixes] << 32 | ranks[tied_suffixes + prefix_length]
        order = np.argsort(keys)
        bounds = run_bounds(keys[order])
        sizes = np.diff(bounds)
        suffixes[tied] = tied_suffixes = tied_suffixes[order]
        ranks[tied_suffixes] = len(gaps) + np.repeat(tied[bounds[:-1]], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        prefix_length = prefix_length * 2
    return suffixes
