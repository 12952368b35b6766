"""Test the pipeline stages individually and end to end."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from emberquake.llm.bpe import tokenizer_path
from emberquake.llm.corpus import load_documents
from emberquake.llm.queries import WORD_TOKENIZER
from tests.llm import samples
from tests.llm.samples import random_prose
from tests.support import collect_sorted_rows

# Operator output columns, which a stage must not confuse with input columns of the same name.
RESULT_NAMES = (
    "kept",
    "n_words",
    "removed",
    "kept_text",
    "pii",
    "piece",
    "length",
    "offset",
)

IDS_AFTER_STAGE = {
    "quality_rules": [None, None, -7, 1, 1, 1, 10, 2**62],
    "simhash_near_dedup": [None, -7, 1, 1, 5, 7, 8, 9, 10, 11],
    "suffix_array_dedup": [None, None, 1, 5, 5, 6, 7, 8, 9, 10],
    "pii": [None, None, None, -7, 1, 1, 1, 5, 5, 6, 7, 8, 9, 10, 11, 2**62],
}


def test_packed_output_reflects_every_stage(spark, tmp_path):
    shared_passage = random_prose(50, 90)
    # The low-quality documents and the email address are synthetic.
    low_quality_docs = [
        (20 + seed, random_prose(20 + seed).replace(" ", " $$$ ")) for seed in range(8)
    ]
    docs = [(seed, random_prose(seed)) for seed in range(8)] + low_quality_docs
    docs += [(30, "too short"), (31, random_prose(0).replace(" ", "  "))]
    docs += [
        (32, f"{random_prose(32)}\n{shared_passage}"),
        (33, f"{random_prose(33)} {shared_passage}"),
    ]
    docs += [(34, f"{random_prose(34)} someone@example.org")]
    labels = [(doc_id, int(doc_id < 20), 0) for doc_id in (*range(6), *range(20, 26))]
    packed = corpus_pipeline.run(spark, samples.write_corpus(tmp_path, docs, labels))

    texts = {seed: random_prose(seed) for seed in (*range(8), 32, 33)} | {
        34: f"{random_prose(34)} <EMAIL>"
    }
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    expected = [
        (doc_id, [*reference_tokenizer.encode(text).ids, 1])
        for doc_id, text in texts.items()
    ]
    assert collect_sorted_rows(packed.select("doc_id", "ids")) == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_clashing_columns(
    spark, tmp_path, name, stage
):
    corpus_dir = samples.write_corpus(tmp_path, samples.EDGE_CASE_DOCUMENTS)
    docs = samples.with_clashing_columns(
        load_documents(spark, corpus_dir), *RESULT_NAMES
    )
    result = stage(spark, docs, corpus_dir)
    if name in IDS_AFTER_STAGE:
        assert result.dtypes == docs.dtypes
        rows = collect_sorted_rows(result)
        assert set(rows) <= set(collect_sorted_rows(docs))
        assert [row[0] for row in rows] == IDS_AFTER_STAGE[name]
    else:
        assert collect_sorted_rows(
            result.filter("piece = 0").select("doc_id")
        ) == collect_sorted_rows(docs[["doc_id"]])


def test_removes_repeated_passages_meeting_word_or_byte_threshold(spark):
    words_50, words_49 = (
        " ".join(f"{size}{i}" for i in range(size)) for size in (50, 49)
    )
    bytes_400 = "x" * 400
    long_passage = random_prose(1, 90)
    texts = [
        f"a {words_50} b",
        f"c\n{words_50}\nd",
        f"e {words_49} f",
        f"g {words_49} h",
    ]
    texts += [
        f"({bytes_400})",
        f"[{bytes_400}] {words_50} i",
        f"<{long_passage}>",
        f"+{long_passage}-",
        words_50,
    ]
    docs = samples.make_documents(spark, enumerate(texts))
    expected = ["a  b", "c\n\nd", *texts[2:4], "()", "[]  i", "<>", "+-"]
    assert collect_sorted_rows(
        corpus_pipeline.cut_repeated_passages(spark, docs, "")
    ) == list(enumerate(expected))


def test_pii_masking_updates_n_chars(spark, tmp_path):
    # The email address is synthetic.
    corpus_dir = samples.write_corpus(tmp_path, [(1, "é someone@example.org")])
    masked = corpus_pipeline.mask_personal_data(
        spark, load_documents(spark, corpus_dir), corpus_dir
    )
    assert collect_sorted_rows(masked.select("text", "n_chars")) == [("é <EMAIL>", 9)]


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, samples.write_corpus(tmp_path, [])).isEmpty()
