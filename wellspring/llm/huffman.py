"""Canonical length-limited Huffman codes with table-driven decoding of many blocks side by side."""

from __future__ import annotations

import numpy as np

#: Bits of the longest code, and ids between two checkpoints.
LONGEST, BLOCK = 18, 512


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits of each symbol's code for the smallest total size with no code over ``longest`` (0: symbol unused).

    Package-merge: each level pairs up the cheapest items of the level below and
    adds the symbols again; a symbol's code is as long as often as it is bought.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols need more than {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    costs = counts[used].astype(np.int64)
    level, packaged = costs, []
    for _ in range(longest):
        packaged.append(np.arange(len(level)) < 0 if not packaged else packages)
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([costs, pairs])
        order = np.argsort(both, kind="stable")
        level, packages = both[order], order >= len(costs)
    bought = 2 * len(used) - 2
    for packages in reversed(packaged):
        pairs = int(packages[:bought].sum())
        lengths[used[: bought - pairs]] += 1
        bought = 2 * pairs
    return lengths


class HuffmanCode:
    """A code that its lengths alone determine: shorter codes first, then smaller symbols."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint64)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        spans = 1 << (LONGEST - lengths[order])
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = starts >> (LONGEST - lengths[order])
        #: For every value of the next LONGEST bits: symbol and length.
        self.table = np.zeros(1 << LONGEST, np.uint32)
        self.table[: int(spans.sum())] = np.repeat(order << 5 | lengths[order], spans)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
        """One bit stream per document, and the bit offsets of its blocks."""
        bits = self.lengths[ids].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(bits)])
        firsts = np.concatenate([[0], np.cumsum(sizes)])
        words = -(-np.diff(ends[firsts]) // 32)  # each stream fills whole 32-bit words
        starts = np.concatenate([[0], np.cumsum(words)])
        offsets = ends[:-1] + np.repeat(32 * starts[:-1] - ends[firsts[:-1]], sizes)
        values = self.codes[ids] << (64 - bits - (offsets & 31)).astype(np.uint64)
        at = offsets >> 5
        stream = np.bincount(at, values >> np.uint64(32), starts[-1] + 1)
        stream += np.bincount(at + 1, values & np.uint64(0xFFFFFFFF), starts[-1] + 1)[: len(stream)]
        packed = stream.astype(">u4").tobytes()
        streams = [packed[4 * a : 4 * b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
        blocks = [offsets[a:b:BLOCK] - 32 * c for a, b, c in zip(firsts[:-1], firsts[1:], starts[:-1], strict=True)]
        return streams, blocks

    def decode(self, streams: list[bytes], blocks: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
        """The ids of all documents, one after another; every block is read from its own checkpoint."""
        packed = np.frombuffer(b"".join(streams) + bytes(8), ">u4").astype(np.uint64)
        pairs = packed[:-1] << np.uint64(32) | packed[1:]
        words = np.array([len(stream) // 4 for stream in streams], np.int64)
        counts = np.array([len(own) for own in blocks], np.int64)
        ordinal = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        position = np.concatenate(blocks).astype(np.int64) + np.repeat(32 * (np.cumsum(words) - words), counts)
        target = np.repeat(np.cumsum(sizes) - sizes, counts) + ordinal * BLOCK
        left = np.minimum(BLOCK, np.repeat(sizes, counts) - ordinal * BLOCK)
        order = np.argsort(-left, kind="stable")
        position, target, left = position[order], target[order], left[order]
        found = np.empty(int(sizes.sum()), np.uint32)
        for step, active in enumerate(np.searchsorted(-left, -np.arange(left.max(initial=0)), side="left")):
            at = position[:active]
            shift = (64 - LONGEST - (at & 31)).astype(np.uint64)
            entry = self.table[(pairs[at >> 5] >> shift).astype(np.int64) & ((1 << LONGEST) - 1)]
            found[target[:active] + step] = entry >> 5
            at += entry & 31
        return found
