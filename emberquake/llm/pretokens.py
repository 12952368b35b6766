"""Split texts into pre-tokens, the units within which a BPE tokenizer applies merges.

The two supported split patterns depend only on the classes of adjacent characters, so a whole
batch is split with a few array operations. Character classes come from the ``tokenizers``
library's own regex engine, whose Unicode version may differ from Python's and Java's.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers, pre_tokenizers

from emberquake.llm import batches

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_ASCII = bytes(range(128))

# Tokenizer file configs for the two supported families, as (normalizer, pre_tokenizer).
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_BYTE_LEVEL_CONFIG = (None, _BYTE_LEVEL | {"use_regex": True})
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL | {"use_regex": False},
]
_WORDS_ONLY_CONFIG = (
    {"type": "Sequence", "normalizers": _WORD_NORMALIZERS},
    {"type": "Sequence", "pretokenizers": _WORD_PRETOKENIZERS},
)


@dataclass(frozen=True)
class PreTokenizer:
    """Splits text into contractions and runs of letters, numbers or other symbols.

    With ``words_only``, text is NFC-normalized and lowercased, whitespace is dropped and each
    digit is a separate pre-token. Otherwise all bytes are preserved and a space attaches to the
    following word. Special tokens always form their own pre-tokens.
    """

    words_only: bool
    specials: tuple[bytes, ...]
    class_starts: np.ndarray
    class_values: np.ndarray

    @classmethod
    def from_description(cls, config: dict) -> PreTokenizer:
        """Build from a parsed tokenizer file, raising ``ValueError`` if it is unsupported."""
        family = (config["normalizer"], config["pre_tokenizer"])
        added_tokens = config["added_tokens"]
        options = ("single_word", "lstrip", "rstrip", "normalized")
        if family not in (_BYTE_LEVEL_CONFIG, _WORDS_ONLY_CONFIG) or any(
            t[o] for t in added_tokens for o in options
        ):
            raise ValueError(
                "This tokenizer's normalizer or split rules are not supported."
            )
        special_tokens = sorted(
            (token["content"].encode() for token in added_tokens), key=len, reverse=True
        )
        return cls(
            family == _WORDS_ONLY_CONFIG, tuple(special_tokens), *_char_class_ranges()
        )

    def split(self, texts: pa.Array) -> batches.WordBatch:
        """Split non-null texts into pre-tokens, returned as UTF-8 bytes."""
        special_pattern = re.compile(
            b"(%b)" % (b"|".join(map(re.escape, self.specials)) or b"(?!)")
        )
        segments, is_special, text_offsets = [], [], [0]
        for text in texts.cast(pa.binary()).to_pylist():
            for i, segment in enumerate(special_pattern.split(text)):
                is_special.append(i % 2 == 1)
                segments.append(
                    _normalize_text(segment)
                    if self.words_only and not is_special[-1]
                    else segment
                )
            text_offsets.append(len(segments))
        data, offsets = batches.to_buffers(pa.array(segments, pa.large_binary()))

        classes = self._classes(data)
        is_start = self._boundaries(data, offsets, classes)
        special_indices = np.flatnonzero(is_special)
        is_start[
            batches.concat_ranges(
                offsets[special_indices], np.diff(offsets)[special_indices]
            )
        ] = False
        keep_mask = classes != _SPACE if self.words_only else np.ones(len(data), bool)
        words = batches.split_at_boundaries(data, offsets, is_start, keep_mask)
        return words._replace(offsets=words.offsets[text_offsets])

    def _classes(self, data: np.ndarray) -> np.ndarray:
        """Map each byte to the class of the character it belongs to."""

        def lookup_classes(code_points: np.ndarray) -> np.ndarray:
            return self.class_values[
                self.class_starts.searchsorted(code_points, "right") - 1
            ]

        classes = lookup_classes(np.arange(256))[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = lookup_classes(code_points)[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return classes

    def _boundaries(
        self, data: np.ndarray, offsets: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the bytes that start a pre-token."""
        is_segment_boundary = np.zeros(len(data) + 1, bool)
        is_segment_boundary[offsets] = True
        is_start = is_segment_boundary | np.append(
            batches.run_start_mask(classes), True
        )
        if self.words_only:
            is_start[:-1] |= (classes == _NUMBER) & (data & 0xC0 != 0x80)
        else:
            last_space = np.flatnonzero(
                (classes == _SPACE) & is_start[1:] & ~is_segment_boundary[1:]
            )
            is_start[last_space[data[last_space] == ord(" ")] + 1] = False
            while (is_continuation := data[last_space] & 0xC0 == 0x80).any():
                last_space -= is_continuation
            is_start[last_space] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        remaining_bytes = (
            offsets[offsets.searchsorted(apostrophes, "right")] - apostrophes
        )
        for contraction in _CONTRACTIONS:
            matches = apostrophes[remaining_bytes >= len(contraction)]
            for i, byte in enumerate(contraction):
                matches = matches[data[matches + i] == byte]
            is_start[matches + 1] = False
            is_start[matches + len(contraction)] = True
        return is_start[:-1]


def _normalize_text(segment: bytes) -> bytes:
    """NFC-normalize and lowercase text, with a Python fast path where it matches the library."""
    non_ascii = segment.translate(None, _ASCII).decode()
    if not non_ascii:
        return segment.lower()
    text = segment.decode()
    all_assigned = non_ascii.isprintable() or "Cn" not in map(
        unicodedata.category, set(non_ascii)
    )
    if all_assigned and "Σ" not in non_ascii and unicodedata.is_normalized("NFC", text):
        return text.lower().encode()
    return (
        normalizers.Lowercase()
        .normalize_str(normalizers.NFC().normalize_str(text))
        .encode()
    )


@cache
def _char_class_ranges() -> tuple[np.ndarray, np.ndarray]:
    """Return the first code point and the class of each contiguous character class range."""
    classes = np.full(0x110000, _OTHER, np.uint8)
    for plane_start in range(0, len(classes), 0x10000):
        plane = np.arange(plane_start, plane_start + 0x10000, dtype="<u4")
        characters = plane.tobytes().decode("utf-32-le", "replace")
        for char_class, pattern in (
            (_LETTER, r"\p{L}+"),
            (_NUMBER, r"\p{N}+"),
            (_SPACE, r"\s+"),
        ):
            splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
            for _, (start, end) in splitter.pre_tokenize_str(characters):
                classes[plane_start + start : plane_start + end] = char_class
    starts = np.flatnonzero(batches.run_start_mask(classes))
    return starts, classes[starts]
