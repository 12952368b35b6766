"""A memory-mapped, minimal acyclic finite-state transducer (FST) from words to token ids.

Words with a common prefix share states. Each id is emitted on the earliest arc where it is common
to all words using that arc. This leaves many identical suffixes, which also share states.

The file holds 64-bit integers: the number of arcs and the start state; each arc's key (state and
label, ascending); each arc's target; the offsets of the arcs' outputs; and those outputs.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from emberquake.llm import batches

# Labels 0-255 are bytes. An end-of-word arc accepts the word and emits its remaining ids.
_WORD_END = 256
_LABELS = 257

_Entry = tuple[bytes, tuple[int, ...]]


def compile_lexicon(words: Iterable[bytes], ids: Iterable[Sequence[int]]) -> bytes:
    """Compile distinct words and their token ids into a serialized transducer."""
    keys = array("q")
    targets = array("q")
    output_offsets = array("q", [0])
    outputs = array("q")
    states: dict[tuple, int] = {(): 0}

    def build_state(entries: list[_Entry], depth: int, num_emitted: int) -> int:
        """Return the state for entries with a common ``depth``-byte, ``num_emitted``-id prefix."""
        arcs = []
        for next_byte, group in groupby(
            entries, lambda entry: entry[0][depth : depth + 1]
        ):
            child_entries = list(group)
            id_prefix = commonprefix([token_ids for _, token_ids in child_entries])
            target = (
                build_state(child_entries, depth + 1, len(id_prefix))
                if next_byte
                else 0
            )
            arcs.append(
                (
                    next_byte[0] if next_byte else _WORD_END,
                    target,
                    id_prefix[num_emitted:],
                )
            )
        signature = tuple(sorted(arcs))
        if signature not in states:
            states[signature] = len(states)
            for label, target, output in signature:
                keys.append(states[signature] * _LABELS + label)
                targets.append(target)
                outputs.extend(output)
                output_offsets.append(len(outputs))
        return states[signature]

    start_state = build_state(sorted(zip(words, map(tuple, ids))), 0, 0)
    sections = [[len(keys), start_state], keys, targets, output_offsets, outputs]
    return np.concatenate(sections).astype("<i8").tobytes()


class Lexicon:
    """A compiled lexicon, memory-mapped read-only so all workers on a host share its pages."""

    def __init__(self, path: str) -> None:
        content = np.asarray(np.memmap(path, "<i8", mode="r"))
        num_arcs, self.start = content[:2]
        sections = np.split(content[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1])
        self.keys, self.targets, self.output_offsets, self.outputs = sections

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a boolean mask of the words found in the lexicon, and their token ids.

        Traversal is vectorized across all words, advancing one byte per step.
        """
        data, offsets = batches.to_buffers(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _WORD_END)
        offsets = offsets + np.arange(len(offsets))
        path = np.full(len(labels), -1)
        positions, state = offsets[:-1], self.start
        while len(positions) and len(self.keys):
            key = state * _LABELS + labels[positions]
            arc = self.keys.searchsorted(key)
            has_arc = self.keys.take(arc, mode="clip") == key
            path[positions[has_arc]] = arc[has_arc]
            is_active = has_arc & (labels[positions] != _WORD_END)
            positions = positions[is_active] + 1
            state = self.targets[arc[is_active]]

        accepted = path[offsets[1:] - 1] >= 0
        path_lengths = np.diff(offsets)
        arcs = path[accepted.repeat(path_lengths)]
        counts = self.output_offsets[arcs + 1] - self.output_offsets[arcs]
        ids = self.outputs[
            batches.concat_ranges(self.output_offsets[arcs], counts)
        ].astype(np.int32)
        word_offsets = batches.lengths_to_offsets(counts)[
            batches.lengths_to_offsets(path_lengths[accepted])
        ]
        return accepted, batches.to_lists(ids, word_offsets)
