"""Predefined queries that run each operator on the ``documents`` table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberquake.llm.bpe import Bpe, tokenizer_path
from emberquake.llm.corpus import (
    document_key,
    load_documents,
    load_labels,
    text_or_empty,
)
from emberquake.llm.encoding import Codec
from emberquake.llm.license_rules import RULES
from emberquake.llm.licenses import scan_licenses
from emberquake.llm.packing import chunk_documents, pack_pieces
from emberquake.llm.passages import remove_repeated_passages, find_repeated_word_runs
from emberquake.llm.pii import find_personal_data
from emberquake.llm.quality import REPORTED_COUNTS, fit_quality_model, score_quality
from emberquake.llm.simhash import near_duplicate_groups
from emberquake.llm.token_counts import count_tokens
from emberquake.llm.toxicity import fit_toxicity_model, score_toxicity

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 512
SEQUENCE_CAPACITY = 4096
END_OF_DOCUMENT = 1
PASSAGE_WORDS = 50

BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
BASE_KINDS = ("email", "ip", "card", "phone")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and its rule and model quality filter results."""
    docs = load_documents(spark, data_dir)
    scored_docs = score_quality(
        docs, fit_quality_model(docs, load_labels(spark, data_dir))
    )
    return scored_docs.select(
        "doc_id", *REPORTED_COUNTS, "base_failed", "kept", "quality_score"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most 3 bits.
    """
    groups = near_duplicate_groups(
        load_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the ids from training."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    docs = load_documents(spark, data_dir)
    model = fit_toxicity_model(docs, load_labels(spark, data_dir).filter(~is_held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    tokenizer = Bpe.from_file(tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    counts = count_tokens(load_documents(spark, data_dir), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated 400-byte substrings and hash the remaining bytes.

    ``n_passage_bytes`` counts the bytes in duplicated 50-word passages of any byte length.
    """
    docs = load_documents(spark, data_dir)
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    report = remove_repeated_passages(docs, min_bytes=400).select(
        document_key().alias("key"),
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
    zero = F.lit(0).cast("long")
    passage_bytes = F.aggregate(
        "word_runs", zero, lambda acc, run: acc + run["end"] - run["start"]
    )
    report = report.join(find_repeated_word_runs(docs, PASSAGE_WORDS), "key", "left")
    return report.withColumn("n_passage_bytes", F.coalesce(passage_bytes, zero)).drop(
        "key", "word_runs"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and base phrase positions, even if suppressed."""
    base_ranks = [
        rank for rank, rule in enumerate(RULES) if rule.pattern in BASE_PHRASES
    ]
    base_matches = F.filter("matches", lambda match: match["rank"].isin(base_ranks))

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).cast("long").alias("first_word"),
        F.array_max(base_matches["start"]).cast("long").alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(F.concat(base_matches["label"], "licenses")).alias("labels"),
        F.col("license_score").alias("score"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        sorted_spans = F.sort_array(spans)
        formatted = F.transform(
            sorted_spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_personal_data(load_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 4096-token sequences and return each chunk's position."""
    tokenizer = Bpe.from_file(tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    docs = load_documents(spark, data_dir)
    chunks = chunk_documents(
        docs, tokenizer, SEQUENCE_CAPACITY, END_OF_DOCUMENT, with_ids=False
    )
    return pack_pieces(chunks, SEQUENCE_CAPACITY)


def encoding_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = Bpe.from_file(tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    docs = load_documents(spark, data_dir)
    round_tripped = Codec.for_corpus(docs, tokenizer).round_trip(docs)
    return round_tripped.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
