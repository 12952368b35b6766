"""An array-backed byte-level BPE tokenizer with exact, vectorized merging of pre-tokens."""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberquake.llm import batches
from emberquake.llm.corpus import text_or_empty
from emberquake.llm.pretokens import PreTokenizer

# Pre-tokens are deduplicated within each slice, so slices are larger here than elsewhere.
SLICE_BYTES = 4 << 20

# Vectorized merging is quadratic in word length, so longer words use a heap instead.
_MATRIX_WIDTH = 48

_MAX_FREQUENT_BYTES = 32


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Bpe:
    """A BPE tokenizer that matches the ``tokenizers`` library with ``add_special_tokens=False``.

    ``pairs`` lists the mergeable id pairs by rank, and ``merged`` holds the resulting token ids.
    ``byte_ids`` maps the 256 bytes to ids: row 0 within a word, and row 1 at the end of a word.
    """

    pre_tokenizer: PreTokenizer
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    special_ids: np.ndarray
    spellings: pa.Array
    separator: bytes

    @classmethod
    def from_file(cls, path: str) -> Bpe:
        """Load a ``tokenizers`` JSON file. Only the driver needs the file, not the executors."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        decoder = config["decoder"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        is_plain_bpe = model["type"] == "BPE" and not any(
            map(model.get, unsupported_options)
        )
        if not is_plain_bpe or (decoder and decoder["type"] != "ByteLevel"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

        pre_tokenizer = PreTokenizer.from_description(config)
        vocab = model["vocab"] | {t["content"]: t["id"] for t in config["added_tokens"]}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        alphabet = _byte_alphabet()
        suffixes = ("", model["end_of_word_suffix"] or "")
        token_bytes = [b""] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            as_bytes = decoder and all(character in alphabet for character in token)
            token_bytes[token_id] = (
                bytes(map(alphabet.get, token)) if as_bytes else token.encode()
            )
        return cls(
            pre_tokenizer=pre_tokenizer,
            byte_ids=np.array(
                [[vocab[c + suffix] for c in alphabet] for suffix in suffixes], np.int32
            ),
            pairs=pd.Index(
                [
                    vocab[left] * len(token_bytes) + vocab[right]
                    for left, right in merges
                ]
            ),
            merged=np.array([vocab[left + right] for left, right in merges], np.int32),
            special_ids=np.array(
                [vocab[text.decode()] for text in pre_tokenizer.specials], np.int32
            ),
            spellings=pa.array(token_bytes, pa.binary()),
            separator=b"" if decoder else b" ",
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words = self.pre_tokenizer.split(texts)
        return gather_token_ids(words, self.merge(words.distinct))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, keeping special tokens and skipping unknown ids.

        If the tokenizer file has no decoder, the raw token strings are joined with spaces.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self.spellings))
        offsets = batches.lengths_to_offsets(
            ids.value_lengths().fill_null(0).to_numpy()
        )
        offsets -= np.flatnonzero(~in_vocab).searchsorted(offsets)
        tokens = batches.to_lists(self.spellings.take(flat_ids[in_vocab]), offsets)
        joined = pc.binary_join(tokens, self.separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Return each pre-token's ids, merging the lowest-ranked pair first (leftmost on ties)."""
        groups = list(self._merged_groups(words))
        counts = np.zeros(len(words), np.int64)
        for word_indices, ids in groups:
            counts[word_indices] = ids.shape[1]
        offsets = batches.lengths_to_offsets(counts)
        flat_ids = np.empty(offsets[-1], np.int32)
        for word_indices, ids in groups:
            flat_ids[offsets[word_indices, None] + np.arange(ids.shape[1])] = ids
        return batches.to_lists(flat_ids, offsets)

    def count_pieces(self, words: pa.Array) -> pa.Array:
        """Count the tokens in each pre-token."""
        counts = np.zeros(len(words), np.int64)
        for word_indices, ids in self._merged_groups(words):
            counts[word_indices] = ids.shape[1]
        return pa.array(counts)

    def _merged_groups(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, token id matrix) for groups of words with the same token count."""
        data, offsets = batches.to_buffers(words)
        lengths = np.diff(offsets)
        symbols = self.byte_ids[0][data]
        symbols[offsets[1:] - 1] = self.byte_ids[1][data[offsets[1:] - 1]]

        special_tokens = pa.array(self.pre_tokenizer.specials, words.type)
        special_indices = pc.index_in(words, special_tokens).fill_null(-1).to_numpy()
        special_rows = np.flatnonzero(special_indices >= 0)
        lengths[special_rows] = 0
        yield special_rows, self.special_ids[special_indices[special_rows], None]
        for word_index in np.flatnonzero(lengths > _MATRIX_WIDTH):
            word_symbols = symbols[
                offsets[word_index] : offsets[word_index + 1]
            ].tolist()
            yield np.array([word_index]), np.array([self._merge_long(word_symbols)])
        yield from self._merge_short(symbols, offsets, lengths)

    def _merge_short(
        self, symbols: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge words in batches of equal length, longest first.

        Each pass applies one merge per word and carries the shortened words into the next batch.
        """
        no_merge_rank = len(self.merged)
        initial_ranks = self._ranks(symbols, np.roll(symbols, -1))
        word_indices = np.empty(0, np.int64)
        ids = ranks = np.empty(0, np.int32)
        for width in range(min(_MATRIX_WIDTH, lengths.max(initial=0)), 0, -1):
            new_word_indices = np.flatnonzero(lengths == width)
            symbol_indices = offsets[new_word_indices, None] + np.arange(width)
            word_indices = np.append(word_indices, new_word_indices)
            ids = np.append(ids, symbols[symbol_indices]).reshape(-1, width)
            ranks = np.append(ranks, initial_ranks[symbol_indices]).reshape(-1, width)
            ranks[:, -1] = no_merge_rank
            merge_pos = np.arange(len(word_indices)) * width + ranks.argmin(axis=1)
            can_merge = ranks.take(merge_pos) < no_merge_rank
            yield word_indices[~can_merge], ids[~can_merge]

            word_indices = word_indices[can_merge]
            merge_pos = merge_pos[can_merge]
            ids.put(merge_pos, self.merged[ranks.take(merge_pos)])
            keep_mask = can_merge.repeat(width)
            keep_mask[merge_pos + 1] = False
            ids = ids.ravel()[keep_mask]
            ranks = ranks.ravel()[keep_mask]
            merge_pos = np.arange(len(word_indices)) * (width - 1) + merge_pos % width
            # A pair that spans two words falls in the last column, which the next pass resets.
            for left in (merge_pos - 1, merge_pos):
                ranks[left] = self._ranks(ids[left], ids.take(left + 1, mode="wrap"))

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Merge one word using a linked list of symbols and a min-heap of mergeable pairs."""
        size, tombstone = len(ids), -1
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))

        def get_heap_key(left: int) -> int | None:
            if left < 0 or ids[left] == tombstone or next_pos[left] == size:
                return None
            rank = self._rank_by_pair.get(
                ids[left] * len(self.spellings) + ids[next_pos[left]]
            )
            return None if rank is None else rank * size + left

        heap = sorted(key for key in map(get_heap_key, range(size)) if key is not None)
        while heap:
            rank, left = divmod(min_key := heapq.heappop(heap), size)
            if get_heap_key(left) != min_key:
                continue
            right = next_pos[left]
            ids[left], ids[right] = int(self.merged[rank]), tombstone
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for key in map(get_heap_key, (prev_pos[left], left)):
                if key is not None:
                    heapq.heappush(heap, key)
        return [symbol for symbol in ids if symbol != tombstone]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or one past the last rank if it has no merge rule."""
        ranks = self.pairs.get_indexer(
            left.astype(np.int64) * len(self.spellings) + right
        )
        return np.where(ranks < 0, len(self.merged), ranks).astype(np.int32)

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}


def gather_token_ids(
    words: batches.WordBatch, ids_by_word: pa.ListArray
) -> pa.ListArray:
    """Assemble each text's token ids from the ids of the distinct pre-tokens."""
    gathered = ids_by_word.take(words.codes)
    return batches.to_lists(gathered.values, gathered.offsets.to_numpy()[words.offsets])


def pretoken_frequencies(docs: DataFrame, pre_tokenizer: PreTokenizer) -> DataFrame:
    """Return each distinct ``pretoken`` in the corpus with its ``frequency``.

    Counts are pre-aggregated before the shuffle, so very common words do not cause skew.
    """

    def count_pretokens(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for row_slice in batches.slice_by_bytes(batch["text"], SLICE_BYTES):
                words = pre_tokenizer.split(batch["text"][row_slice])
                yield pa.record_batch(
                    {"pretoken": words.distinct, "n": np.bincount(words.codes)}
                )

    counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_pretokens, "pretoken binary, n long"
    )
    return counts.groupBy("pretoken").agg(F.sum("n").alias("frequency"))


def select_top_pretokens(frequencies: DataFrame, limit: int) -> DataFrame:
    """Select at most ``limit`` of the most frequent pre-tokens of up to 32 bytes.

    ``frequencies`` should be materialized. To avoid a global sort, the cutoff comes from a
    log-scale histogram with 16 buckets per doubling.
    """
    candidates = frequencies.filter(F.length("pretoken") <= _MAX_FREQUENT_BYTES)
    bucket = F.floor(16 * F.log2("frequency"))
    for cutoff, word_count in sorted(
        candidates.groupBy(bucket).count().collect(), reverse=True
    ):
        limit -= word_count
        if limit < 0:
            return candidates.filter(bucket > cutoff)
    return candidates


def _byte_alphabet() -> dict[str, int]:
    """Build the character-to-byte map. Non-printable bytes and space use code points from 256."""
    fallback_chars = map(chr, range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return {
        chr(byte) if is_visible[byte] else next(fallback_chars): byte
        for byte in range(256)
    }
