"""Byte-pair merging driven by a bucket queue with a hierarchical bitmap.

All pieces (pre-tokens) in a batch share one linked list and one queue. Finding the next rank takes a few bitwise
operations, and its whole bucket is merged in one vectorised step, so a pre-token of a million bytes costs no
more per byte than an ordinary word.
"""

from collections.abc import Iterator, Mapping

import numpy as np

_NO_RANK = np.iinfo(np.int32).max


class RankQueue:
    """A priority queue of positions, bucketed by merge rank, with a three-level bitmap of non-empty buckets.

    Each bit in ``_leaves`` represents a rank, each bit in ``_branches`` a 64-bit word of leaves, and each bit in
    ``_root`` a word of branches.
    """

    def __init__(self, num_ranks: int) -> None:
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._leaves = [0] * ((num_ranks >> 6) + 1)
        self._branches = [0] * ((num_ranks >> 12) + 1)
        self._root = 0

    def push(self, rank: int, positions: np.ndarray) -> None:
        if rank in self._buckets:
            self._buckets[rank].append(positions)
            return
        self._buckets[rank] = [positions]
        self._leaves[rank >> 6] |= 1 << (rank & 63)
        self._branches[rank >> 12] |= 1 << (rank >> 6 & 63)
        self._root |= 1 << (rank >> 12)

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop buckets as (rank, sorted positions), lowest rank first. Pushing during iteration is allowed."""
        while self._root:
            branch = _lowest_set_bit(self._root)
            leaf = branch << 6 | _lowest_set_bit(self._branches[branch])
            rank = leaf << 6 | _lowest_set_bit(self._leaves[leaf])
            self._leaves[leaf] ^= 1 << (rank & 63)
            if not self._leaves[leaf]:
                self._branches[branch] ^= 1 << (leaf & 63)
                if not self._branches[branch]:
                    self._root ^= 1 << branch
            positions = np.concatenate(self._buckets.pop(rank))
            positions.sort()
            yield rank, positions


class Merges:
    """Rank lookup tables for single bytes and for token pairs that merge into another vocabulary token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.ranks = max(ranks.values()) + 1
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*pairs, (np.iinfo(np.int64).max, _NO_RANK)]
        ).T.copy()

    def of_pairs(self, left: np.ndarray | int, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], _NO_RANK
        )


def merge_pieces(
    data: np.ndarray, offsets: np.ndarray, merges: Merges
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to non-empty byte pieces and return the token ids and their offsets.

    Within each piece, the lowest-ranked adjacent pair is merged, leftmost first, until no merges remain.
    """
    parts = _PartList(data, offsets, merges)
    if not parts.merge_all(whole_buckets=True):
        parts = _PartList(data, offsets, merges)
        parts.merge_all(whole_buckets=False)
    token_positions = np.flatnonzero(parts.ids >= 0)
    return parts.ids[token_positions], token_positions.searchsorted(offsets)


class _PartList:
    """A doubly linked list of parts, indexed by starting byte position. A shared sentinel terminates every piece.

    ``_offered`` holds the rank of merging a part with its successor; a queue entry that no longer matches
    it is stale and is skipped.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, merges: Merges) -> None:
        end = len(data)
        self.ids = np.append(merges.of_byte[data], -1)
        self._offsets = offsets
        self._merges = merges
        self._queue = RankQueue(merges.ranks)
        self._following = np.arange(1, end + 2)
        self._preceding = np.arange(-1, end)
        self._following[offsets - 1] = self._preceding[offsets] = end
        self._offered = np.full(end + 1, _NO_RANK, np.int32)
        for positions in np.array_split(np.arange(end), end // 500_000 + 1):
            self._offer(positions)

    def merge_all(self, whole_buckets: bool) -> bool:
        """Apply all queued merges, either a whole bucket or one position per piece at a time.

        Merging whole buckets is correct as long as no merge creates a pair with a lower rank than its own, which
        holds for trained vocabularies. If one does, abort and return False.
        """
        ids = self.ids
        successors = self._following
        predecessors = self._preceding
        pair_ranks = self._offered
        for rank, entries in self._queue.drain():
            starts = entries[pair_ranks[entries] == rank]
            if not len(starts):
                continue
            starts = (
                self._without_overlaps(starts)
                if whole_buckets
                else self._first_of_each_piece(rank, starts)
            )
            right_parts = successors[starts]
            ends = successors[right_parts]
            is_adjacent = ends[:-1] == starts[1:]
            min_intermediate_rank = (
                self._merges.of_pairs(rank, ids[starts[1:][is_adjacent]]).min()
                if is_adjacent.any()
                else rank
            )
            ids[starts], ids[right_parts], pair_ranks[right_parts] = rank, -1, _NO_RANK
            successors[starts], predecessors[ends] = ends, starts
            min_new_rank = self._offer(
                np.concatenate(
                    [
                        starts,
                        predecessors[starts[:1]],
                        predecessors[starts[1:][~is_adjacent]],
                    ]
                )
            )
            if whole_buckets and min(min_new_rank, min_intermediate_rank) < rank:
                return False
        return True

    def _offer(self, positions: np.ndarray) -> int:
        """Enqueue the merge of each given part with its successor and return the lowest rank among them."""
        ranks = self._merges.of_pairs(
            self.ids[positions], self.ids[self._following[positions]]
        )
        self._offered[positions] = ranks
        entries = (ranks << 32 | positions)[ranks != _NO_RANK]
        if not len(entries):
            return _NO_RANK
        entries.sort()
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        bucket_starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, stop in zip(
            ranks[bucket_starts].tolist(),
            bucket_starts,
            [*bucket_starts[1:], None],
            strict=True,
        ):
            self._queue.push(rank, positions[start:stop])
        return ranks[0]

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of overlapping pairs (e.g. "aaaa"), starting from the left."""
        is_overlapping = self._following[starts[:-1]] == starts[1:]
        if not is_overlapping.any():
            return starts
        indices = np.arange(len(starts))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, is_overlapping), 0, indices)
        )
        return starts[(indices - run_starts) % 2 == 0]

    def _first_of_each_piece(self, rank: int, starts: np.ndarray) -> np.ndarray:
        is_first = (
            np.diff(self._offsets.searchsorted(starts, side="right"), prepend=0) > 0
        )
        if not is_first.all():
            self._queue.push(rank, starts[~is_first])
        return starts[is_first]


def _lowest_set_bit(word: int) -> int:
    return (word & -word).bit_length() - 1
