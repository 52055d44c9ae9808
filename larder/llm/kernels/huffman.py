"""Length-limited canonical Huffman coding with independently decodable blocks."""

import numpy as np

from larder.llm.kernels.batches import sizes_to_offsets, run_start_mask

# A code plus its offset within the first byte (up to 7 bits) must fit in 32 bits.
MAX_SUPPORTED_CODE_LENGTH = 24


def code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Return optimal code lengths of at most `max_length` bits, with 0 for unused ids.

    Uses package-merge (Larmore and Hirschberg, 1990). Each level sorts the ids and the packages
    (pairs from the level below) by weight. An id's length is the number of levels that select it.
    """
    used_ids = np.flatnonzero(counts)
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    if (
        not max(1, (len(used_ids) - 1).bit_length())
        <= max_length
        <= MAX_SUPPORTED_CODE_LENGTH
    ):
        raise ValueError(
            f"can't give {len(used_ids)} ids codes of at most {max_length} bits"
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths

    weights, levels = counts[:0], []
    for _ in range(max_length):
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        levels.append(order < len(used_ids))
    n_selected = 2 * len(used_ids) - 2
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class CanonicalCode:
    """A canonical Huffman code, with consecutive codewords assigned in (length, id) order.

    Each byte is written most significant bit first.
    """

    def __init__(self, lengths: np.ndarray, block_tokens: int):
        self._block_tokens = block_tokens
        self._lengths = lengths.astype(np.uint8)
        self._longest = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        used_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        entry_counts = 1 << (self._longest - lengths[used_ids].astype(np.int64))
        self._table = np.repeat(used_ids.astype(np.uint32), entry_counts)
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[used_ids] = (
            sizes_to_offsets(entry_counts)[:-1].astype(np.uint64) << 64 - self._longest
        )

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode `ids`, returning the packed bitstream and the bit offset of each block."""
        bounds = sizes_to_offsets(self._lengths.take(ids))
        offsets, n_bits = bounds[:-1], int(bounds[-1])
        # Sum the codes that start in the same 32-bit word. They may spill into the next word.
        word_indices = offsets >> 5
        run_starts = np.flatnonzero(run_start_mask(word_indices))
        shifted = self._left_aligned.take(ids) >> (offsets & 31).view(np.uint64)
        sums = np.add.reduceat(shifted, run_starts)
        words = np.zeros(len(sums) + 1, np.uint32)
        words[:-1] = sums >> 32
        words[1:] |= sums.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (n_bits + 7) // 8],
            offsets[:: self._block_tokens],
        )

    def decode(self, bits: bytes, block_offsets: np.ndarray, count: int) -> np.ndarray:
        """Decode the first `count` ids from the blocks that start at `block_offsets`.

        All blocks are decoded in lockstep, with one table lookup per id.
        """
        padded = bits + bytes(self._block_tokens * self._longest // 8 + 5)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(np.int64)
        ids = np.empty((self._block_tokens, len(block_offsets)), np.uint32)
        bit_offsets = block_offsets.astype(np.int64)
        for step_ids in ids[:count]:
            lookahead = windows.take(bit_offsets >> 3) >> (
                32 - self._longest - (bit_offsets & 7)
            )
            self._table.take(
                lookahead & (1 << self._longest) - 1, out=step_ids, mode="clip"
            )
            bit_offsets += self._lengths.take(step_ids)
        return ids.T.ravel()[:count]
