"""Set similarity search within one tile of the Jaccard join.

Implements the index-level and answer-level skipping of Wang et al., "Leveraging Set Relations
in Exact Set Similarity Join" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from stockcast.llm.batches import concat_ranges

# At or above this similarity, adjusting another set's overlaps is cheaper than a new search.
FOLLOWER_PERCENT = 80


class SkippingIndex:
    """An inverted index with posting lists split into blocks by set size, sorted by position.

    Set `i` has `tokens[offsets[i]:offsets[i + 1]]`, in a global token order. `sizes[i]` also
    counts the tokens unique to the set, which are omitted and sort before all the others.
    """

    def __init__(
        self, tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, percent: int
    ) -> None:
        vocabulary, self._tokens = np.unique(tokens, return_inverse=True)
        self._offsets = offsets
        self._sizes = sizes
        self._percent = percent
        self._marks = np.zeros(len(vocabulary), bool)
        self._stride = int(sizes.max()) + 1

        set_indices = np.repeat(np.arange(len(sizes)), np.diff(offsets))
        position = (
            sizes[set_indices] - offsets[set_indices + 1] + np.arange(len(tokens))
        )
        block_key = self._tokens * self._stride + sizes[set_indices]
        order = np.lexsort((position, block_key))
        self._owners = set_indices[order]
        self._list_starts = np.searchsorted(
            self._tokens[order], np.arange(len(vocabulary) + 1)
        )
        self._block_keys, self._block_starts, block_indices = np.unique(
            block_key[order], return_index=True, return_inverse=True
        )
        self._entry_keys = block_indices * self._stride + position[order]

    def answers(self, probe_mask: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set selected by `probe_mask` with the other sets that are similar to it.

        A searched set is the leader of its close matches, the followers. Its search is widened by
        their maximum token difference, so their results can be derived from its overlaps.
        """
        pending = probe_mask.copy()
        # Above 100 - percent, any set similar to a follower shares a token with its leader.
        follower_threshold = max(self._percent, FOLLOWER_PERCENT, 101 - self._percent)
        for leader in np.flatnonzero(probe_mask):
            if not pending[leader]:
                continue
            pending[leader] = False
            candidates, overlaps = self.search(leader)
            yield leader, candidates[
                self._similar(leader, candidates, overlaps, self._percent)
            ]

            is_follower = pending[candidates] & self._similar(
                leader, candidates, overlaps, follower_threshold
            )
            if not is_follower.any():
                continue
            followers = candidates[is_follower]
            pending[followers] = False
            max_sizes = np.maximum(self._sizes[followers], self._sizes[leader])
            candidates, overlaps = self.search(
                leader, slack=int((max_sizes - overlaps[is_follower]).max())
            )
            for follower in followers:
                added_counts = self._holdings(self._only_in(follower, leader))
                removed_counts = self._holdings(self._only_in(leader, follower))
                follower_overlaps = (
                    overlaps + (added_counts - removed_counts)[candidates]
                )
                yield follower, candidates[
                    self._similar(
                        follower, candidates, follower_overlaps, self._percent
                    )
                ]

    def search(self, probe: int, slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return the sets at most `slack` short of the required overlap, and their overlaps."""
        candidates = self._candidates(probe, slack)
        starts = self._offsets[candidates]
        ends = self._offsets[candidates + 1]
        is_shared = self._has(probe, self._tokens[concat_ranges(starts, ends)])
        candidate_indices = np.repeat(np.arange(len(candidates)), ends - starts)
        overlaps = np.bincount(candidate_indices[is_shared], minlength=len(candidates))
        meets_threshold = overlaps + slack >= self._needed(
            self._sizes[probe], self._sizes[candidates]
        )
        return candidates[meets_threshold], overlaps[meets_threshold]

    def _candidates(self, probe: int, slack: int) -> np.ndarray:
        """Return the sets that pass the prefix, length and positional filters for `probe`."""
        tokens = self._tokens_of(probe)
        size = self._sizes[probe]
        percent = self._percent
        remaining = np.arange(len(tokens), 0, -1) + slack
        max_sizes = np.minimum(
            remaining * (100 + percent) // percent - size, self._stride - 1
        )
        min_size = max(-((slack * (100 + percent) - percent * size) // 100), 1)
        in_prefix = max_sizes >= min_size
        base_keys = tokens[in_prefix] * self._stride
        blocks = concat_ranges(
            np.searchsorted(self._block_keys, base_keys + min_size),
            np.searchsorted(
                self._block_keys, base_keys + max_sizes[in_prefix], "right"
            ),
        )
        # All sets in a block need the same overlap, so skip the postings past a cutoff position.
        sizes = self._block_keys[blocks] % self._stride
        max_positions = np.minimum(
            sizes - self._needed(size, sizes) + slack, self._stride - 1
        )
        ends = np.searchsorted(
            self._entry_keys, blocks * self._stride + max_positions, "right"
        )
        return np.flatnonzero(
            np.bincount(self._owners[concat_ranges(self._block_starts[blocks], ends)])
        )

    def _needed(self, size: int, sizes: np.ndarray) -> np.ndarray:
        return -(-self._percent * (size + sizes) // (100 + self._percent))

    def _similar(
        self, probe: int, candidates: np.ndarray, overlaps: np.ndarray, percent: int
    ) -> np.ndarray:
        union_sizes = self._sizes[probe] + self._sizes[candidates] - overlaps
        return (100 * overlaps >= percent * union_sizes) & (candidates != probe)

    def _tokens_of(self, set_index: int) -> np.ndarray:
        return self._tokens[self._offsets[set_index] : self._offsets[set_index + 1]]

    def _has(self, set_index: int, tokens: np.ndarray) -> np.ndarray:
        set_tokens = self._tokens_of(set_index)
        self._marks[set_tokens] = True
        is_member = self._marks[tokens]
        self._marks[set_tokens] = False
        return is_member

    def _only_in(self, set_index: int, other_index: int) -> np.ndarray:
        tokens = self._tokens_of(set_index)
        return tokens[~self._has(other_index, tokens)]

    def _holdings(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of `tokens` each set contains."""
        postings = concat_ranges(
            self._list_starts[tokens], self._list_starts[tokens + 1]
        )
        return np.bincount(self._owners[postings], minlength=len(self._sizes))
