"""BPE encoding and decoding, with a precomputed lexicon for encoding frequent words."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberquake.llm import batches
from emberquake.llm.bpe import (
    SLICE_BYTES,
    Bpe,
    gather_token_ids,
    select_top_pretokens,
    pretoken_frequencies,
)
from emberquake.llm.corpus import materialize, text_or_empty, with_struct_fields
from emberquake.llm.lexicon import Lexicon, compile_lexicon
from emberquake.sources.folders import create_working_folder, write_file


@dataclass(frozen=True)
class Codec:
    """A tokenizer with a lexicon that Spark distributes to every executor, including replacements.

    Words missing from the lexicon fall back to exact BPE merging, so the ids never depend on the
    lexicon's contents. Encoding and decoding do not shuffle. Null or empty text encodes to no ids,
    and null or empty ids decode to an empty string. Rows are processed independently, so doc_ids
    and duplicates have no effect. See the package docs for how other columns and empty tables
    are handled.
    """

    tokenizer: Bpe
    lexicon_name: str

    @classmethod
    def for_corpus(
        cls, docs: DataFrame, tokenizer: Bpe, max_words: int = 100_000
    ) -> Codec:
        """Build a codec whose lexicon holds the corpus's most frequent words of up to 32 bytes."""
        frequencies = materialize(pretoken_frequencies(docs, tokenizer.pre_tokenizer))
        words = (
            select_top_pretokens(frequencies, max_words)
            .toArrow()["pretoken"]
            .combine_chunks()
        )
        lexicon_bytes = compile_lexicon(
            words.to_pylist(), tokenizer.merge(words).to_pylist()
        )
        spark = docs.sparkSession
        filename = f"lexicon-{uuid.uuid4().hex}.bin"
        path = f"{create_working_folder(spark)}/{filename}"
        write_file(spark, path, lexicon_bytes)
        spark.sparkContext.addFile(path)
        return cls(tokenizer, filename)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add an ``ids`` column with the token ids of each text."""
        encode_udf = batches.make_batched_text_udf(self._ids, "array<int>", SLICE_BYTES)
        return docs.withColumn("ids", encode_udf(text_or_empty()))

    def decode(self, df: DataFrame) -> DataFrame:
        """Add a ``decoded`` column with the text decoded from each row's ``ids``."""
        decode_udf = F.arrow_udf(lambda ids: self.tokenizer.decode(ids), "string")
        return df.withColumn("decoded", decode_udf(F.col("ids").cast("array<int>")))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs))`` with one transfer to Python instead of two."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._ids(texts)
            return pa.StructArray.from_arrays(
                [ids, self.tokenizer.decode(ids)], ["ids", "decoded"]
            )

        round_trip_udf = batches.make_batched_text_udf(
            encode_and_decode, "ids array<int>, decoded string", SLICE_BYTES
        )
        return with_struct_fields(docs, round_trip_udf(text_or_empty()))

    def _ids(self, texts: pa.Array) -> pa.ListArray:
        words = self.tokenizer.pre_tokenizer.split(texts)
        in_lexicon, lexicon_ids = Lexicon(SparkFiles.get(self.lexicon_name)).look_up(
            words.distinct
        )
        fallback_ids = self.tokenizer.merge(words.distinct.filter(~in_lexicon))
        indices = (
            np.where(
                in_lexicon,
                np.cumsum(in_lexicon),
                len(lexicon_ids) + np.cumsum(~in_lexicon),
            )
            - 1
        )
        return gather_token_ids(
            words, pa.concat_arrays([lexicon_ids, fallback_ids]).take(indices)
        )
