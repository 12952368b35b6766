"""Suffix arrays by induced sorting (SA-IS), and their permuted longest-common-prefix arrays.

See Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting", and
Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (both 2009).

A suffix is *S-type* (smaller) if it sorts before the next suffix and *L-type* (larger) otherwise.
An S-type suffix that follows an L-type suffix is *leftmost S-type* (LMS).
"""

from __future__ import annotations

import numpy as np

from emberquake.llm import batches

_EMPTY = -1
_SHORTEST_STEP = 64


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes of bytes or dense ``int32`` codes."""
    symbols = data.astype(np.promote_types(data.dtype, np.int16)) + 1
    return _sort_suffixes(np.append(symbols, np.int16(0)))[1:]


def permuted_lcp(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``order``, by text position.

    Where both suffixes are preceded by the same symbol, the value is that of the previous position
    minus one. Only the remaining (irreducible) positions are compared, eight bytes at a time.
    """
    size, width = len(data), data.itemsize
    previous = np.full(size, size, np.int32)
    previous[order[1:]] = order[:-1]
    prev_symbols = np.concatenate(
        [[-1], data[:-1], [-2]], dtype=np.promote_types(data.dtype, np.int16)
    )
    starts = np.flatnonzero(prev_symbols[:size] != prev_symbols[previous])

    blocks = batches.sliding_uint64(data.view(np.uint8))[::width]
    match_ends = np.zeros(size, np.int64)
    pos, prev_pos = starts, previous[starts]
    while len(starts):
        difference = blocks[pos] ^ blocks[prev_pos]
        matched = np.bitwise_count(~difference & (difference - np.uint64(1))) // (
            8 * width
        )
        step = np.minimum(matched, size - np.maximum(pos, prev_pos))
        match_ends[starts] = pos + step
        active = np.flatnonzero(step == 8 // width)
        starts = starts[active]
        pos = pos[active] + 8 // width
        prev_pos = prev_pos[active] + 8 // width
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes of ``symbols``, which must end in a unique zero sentinel."""
    counts = np.bincount(symbols)
    if counts.max() == 1:
        return symbols.argsort()
    is_s_type = _classify_suffixes(symbols)
    lms = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    buckets = _Buckets(symbols, is_s_type, counts)

    lms_index = np.full(len(symbols), _EMPTY, np.int32)
    lms_index[lms] = np.arange(len(lms))
    lms_order = lms_index[buckets.induce(lms[_stable_argsort(symbols[lms])])]
    ranks = _rank_lms_substrings(symbols, lms, lms_order.compress(lms_order != _EMPTY))
    return buckets.induce(lms[_sort_suffixes(ranks)])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols has the type of its last suffix."""
    starts = np.flatnonzero(batches.run_start_mask(symbols))
    run_is_s_type = np.append(np.diff(symbols[starts]) > 0, True)
    return run_is_s_type.repeat(np.diff(starts, append=len(symbols)))


def _rank_lms_substrings(
    symbols: np.ndarray, lms: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the LMS substrings, given their sorted order."""
    starts = lms[order]
    lengths = np.diff(lms, append=lms[-1])[order] + 1
    is_new = batches.run_start_mask(lengths)
    tied, offset = np.flatnonzero(~is_new), 0
    while len(tied):
        differs = symbols[starts[tied] + offset] != symbols[starts[tied - 1] + offset]
        is_new[tied[differs]] = True
        offset += 1
        tied = tied.compress(~differs & (lengths[tied] > offset))
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks


class _Buckets:
    """Suffix array layout: one bucket per first symbol, with L-type suffixes before S-type."""

    def __init__(
        self, symbols: np.ndarray, is_s_type: np.ndarray, counts: np.ndarray
    ) -> None:
        self.symbols, self.counts = symbols, counts
        self.smaller_counts = np.bincount(
            symbols.compress(is_s_type), minlength=len(counts)
        )
        # Target bucket of each suffix's predecessor, for the pass that induces it. The S-type
        # pass scans right to left, so its bucket indices are reversed.
        self.larger_target = np.roll(np.where(is_s_type, _EMPTY, symbols), 1)
        self.smaller_target = np.roll(
            np.where(is_s_type, len(counts) - 1 - symbols, _EMPTY), 1
        )
        self.larger_target[0] = self.smaller_target[0] = _EMPTY

    def induce(self, lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from LMS suffixes sorted by their first symbol."""
        bounds = batches.lengths_to_offsets(self.counts)
        # Suffix 0 has no predecessor, so it is a placeholder for slots the first pass must skip.
        order = np.zeros(len(self.symbols), np.int64)
        lms_counts = np.bincount(self.symbols[lms], minlength=len(self.counts))
        order[batches.concat_ranges(bounds[1:] - lms_counts, lms_counts)] = lms
        _induce_sort(
            order,
            self.larger_target,
            bounds[:-1].copy(),
            self.counts - self.smaller_counts,
        )
        tails = len(order) - bounds[:0:-1]
        _induce_sort(order[::-1], self.smaller_target, tails, self.smaller_counts[::-1])
        return order


def _induce_sort(
    order: np.ndarray, target: np.ndarray, heads: np.ndarray, sizes: np.ndarray
) -> None:
    """Scan ``order`` left to right, appending each suffix's predecessor to its target bucket.

    Entries before the first empty slot are final, so they are processed as one vectorized batch.
    In periodic text each suffix fills a slot just ahead, so the scan falls back to a scalar loop.
    """
    order[batches.concat_ranges(heads, sizes)] = _EMPTY
    slots = memoryview(order)
    targets = memoryview(target)
    next_free = memoryview(heads)
    pos = count = 0
    while pos < len(order):
        lookahead = order[pos : pos + 4 * count + 1024]
        count = int((lookahead == _EMPTY).argmax()) or len(lookahead)
        if count >= _SHORTEST_STEP:
            _append_predecessors(lookahead[:count], order, target, heads)
        else:
            count = 2 * _SHORTEST_STEP
            for suffix in slots[pos : pos + count]:
                if (bucket := targets[suffix]) >= 0:
                    slots[next_free[bucket]] = suffix - 1
                    next_free[bucket] += 1
        pos += count


def _append_predecessors(
    suffixes: np.ndarray, order: np.ndarray, target: np.ndarray, heads: np.ndarray
) -> None:
    buckets = target[suffixes]
    inducing = (buckets >= 0).nonzero()[0]
    inducing = inducing[_stable_argsort(buckets[inducing])]
    buckets = buckets[inducing].astype(np.int64)
    offsets = np.arange(len(buckets))
    offsets[1:] -= np.maximum.accumulate(offsets[1:] * (buckets[1:] != buckets[:-1]))
    order[heads[buckets] + offsets] = suffixes[inducing] - 1
    np.add.at(heads, buckets, 1)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort stably. NumPy radix-sorts 16-bit keys; wider keys sort faster when made unique."""
    if keys.itemsize <= 2:
        return keys.argsort(kind="stable")
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF
