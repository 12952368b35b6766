"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the table directory. All but the
last preserve the input schema and update ``n_chars`` when they modify the text. Every stage
accepts an empty DataFrame, and extra columns are left unchanged regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberquake.llm.bpe import Bpe, tokenizer_path
from emberquake.llm.corpus import load_documents, load_labels, materialize
from emberquake.llm.packing import chunk_documents, pack_pieces
from emberquake.llm.passages import remove_repeated_passages
from emberquake.llm.pii import redact_personal_data
from emberquake.llm.quality import fit_quality_model, score_quality
from emberquake.llm.queries import (
    END_OF_DOCUMENT,
    PASSAGE_WORDS,
    SEQUENCE_CAPACITY,
    WORD_TOKENIZER,
)
from emberquake.llm.simhash import drop_near_duplicates


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using trees fitted on the labels in ``sf_dir``.

    Null and empty texts are dropped. Duplicate rows and rows with a null id are scored normally.
    """
    model = fit_quality_model(load_documents(spark, sf_dir), load_labels(spark, sf_dir))
    return score_quality(_wrap_rows(docs), model).filter("kept").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the smallest id per near-duplicate group.

    Null and empty texts form one group, duplicate rows are kept once, and null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 400 bytes or 50 words and drop any emptied documents.

    Duplicate rows of that length are therefore dropped. Texts that were already null or empty are
    kept, and ids are ignored.
    """
    deduped = remove_repeated_passages(
        _wrap_rows(docs), min_bytes=400, min_words=PASSAGE_WORDS
    )
    is_unchanged = F.size("removed") == 0
    remaining = deduped.filter(is_unchanged | (F.col("kept_text") != ""))
    return _unwrap_rows(
        remaining, F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text"))
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders. All rows are kept and null texts stay null."""
    return _unwrap_rows(redact_personal_data(_wrap_rows(docs)), F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then pack the chunks into 4096-token sequences.

    A null or empty text becomes a one-token chunk. Null and duplicate ids pass through unchanged.
    """
    tokenizer = Bpe.from_file(tokenizer_path(WORD_TOKENIZER))
    chunks = chunk_documents(docs, tokenizer, SEQUENCE_CAPACITY, END_OF_DOCUMENT)
    return pack_pieces(chunks, SEQUENCE_CAPACITY)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each."""
    df = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in ``row`` to avoid name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _unwrap_rows(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``row`` struct, replacing its text and updating ``n_chars`` if present."""
    df = df.select("row", text.alias("text"))
    row = F.col("row").withField("text", F.col("text"))
    row_schema = df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        is_unchanged = F.col("text").eqNullSafe(F.col("row.text"))
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(length)
        )
    return df.select(row.alias("row")).select("row.*")
