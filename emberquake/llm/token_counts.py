"""Count tokens without producing token ids, by joining pre-token frequencies to piece counts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberquake.llm import batches
from emberquake.llm.bpe import (
    SLICE_BYTES,
    Bpe,
    select_top_pretokens,
    pretoken_frequencies,
)
from emberquake.llm.corpus import document_key, materialize, text_or_empty
from emberquake.llm.pretokens import PreTokenizer


def count_tokens(
    docs: DataFrame, tokenizer: Bpe, broadcast_limit: int = 250_000
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    BPE pieces are counted once for each distinct pre-token in the corpus. Each document's pre-token
    frequencies are joined to these counts and summed. The most frequent pre-tokens would be hot
    keys in that join, so the counts of up to ``broadcast_limit`` of them are broadcast and joined
    map-side; the rest use a shuffle join. This parameter affects only the execution plan, not the
    result.

    Null or empty texts have zero tokens. Rows with a null or duplicate id keep their own counts,
    duplicate rows are preserved, and empty input yields no rows. Other input columns are dropped.
    """
    pieces = batches.make_batched_text_udf(tokenizer.count_pieces, "long")("pretoken")
    vocab = materialize(
        pretoken_frequencies(docs, tokenizer.pre_tokenizer).withColumn("pieces", pieces)
    )
    top_pretokens = select_top_pretokens(vocab, broadcast_limit).select(
        "pretoken", "pieces"
    )
    map_side_join = _common_word_join(
        tokenizer.pre_tokenizer,
        docs.sparkSession.sparkContext.broadcast(top_pretokens.toArrow()),
    )

    n_bytes = F.octet_length(text_or_empty()).cast("long")
    terms = docs.select(
        document_key().withField("n_bytes", n_bytes).alias("key"),
        F.inline(map_side_join(text_or_empty())),
    ).select("key.*", "pretoken", "frequency", "subtotal")
    # Subtotal rows have a null pre-token. Salt the join key to avoid skewing one partition.
    salt = F.when(
        F.col("pretoken").isNull(), F.xxhash64("doc_id", "text_hash")
    ).otherwise(0)
    piece_counts = vocab.select(
        "pretoken", "pieces", F.lit(0).cast("long").alias("salt")
    )
    token_count = F.coalesce("subtotal", F.col("frequency") * F.col("pieces"))
    return (
        terms.withColumn("salt", salt)
        .join(piece_counts, ["pretoken", "salt"], "left")
        .groupBy("doc_id", "text_hash", "n_bytes")
        .agg(F.sum(token_count).alias("tokens"), F.count("subtotal").alias("copies"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc_id", "n_bytes", F.expr("tokens DIV copies").alias("n_tokens"))
    )


def _common_word_join(
    pre_tokenizer: PreTokenizer, lookup: Broadcast
) -> Callable[[Column], Column]:
    """Build a UDF that joins each text's pre-tokens to the broadcast lookup table.

    It returns a token ``subtotal`` for the matches, then the frequency of each unmatched pre-token.
    """

    def count_terms(texts: pa.Array) -> pa.Array:
        words = pre_tokenizer.split(texts)
        indices = pc.index_in(words.distinct, lookup.value["pretoken"])
        pieces = (
            lookup.value["pieces"].take(indices).fill_null(0).to_numpy()[words.codes]
        )
        rare = np.flatnonzero(pieces == 0)

        # For each text, slot 0 holds the subtotal and slot n + 1 the pre-token with code n.
        n_slots = len(words.distinct) + 1
        rare_slots = (
            (words.offsets.searchsorted(rare, "right") - 1) * n_slots
            + words.codes[rare]
            + 1
        )
        text_slots = np.arange(len(texts) + 1) * n_slots
        used_slots, frequency = np.unique(
            np.append(text_slots[:-1], rare_slots), return_counts=True
        )
        text_ids, slot = np.divmod(used_slots, n_slots)
        fields = {
            "pretoken": words.distinct.take(pa.array(slot - 1, mask=slot == 0)),
            "frequency": frequency,
            "subtotal": pa.array(
                batches.group_sums(pieces, words.offsets)[text_ids], mask=slot > 0
            ),
        }
        entries = pa.record_batch(fields).to_struct_array()
        return batches.to_lists(entries, used_slots.searchsorted(text_slots))

    return_type = "array<struct<pretoken binary, frequency long, subtotal long>>"
    return batches.make_batched_text_udf(count_terms, return_type, SLICE_BYTES)
