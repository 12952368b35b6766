"""Test encoding, decoding and token counts against the ``tokenizers`` library."""

import json
from functools import cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from emberquake.llm.bpe import Bpe, tokenizer_path
from emberquake.llm.encoding import Codec
from emberquake.llm.lexicon import Lexicon, compile_lexicon
from emberquake.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    encoding_digests,
    token_counts,
)
from emberquake.llm.token_counts import count_tokens
from tests.llm import samples
from tests.support import assert_same_rows, get_explain_plan, collect_sorted_rows

both_tokenizers = pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])

FRAGMENTS = [*" '' \n\tsStremvld1²9.!é́Σσİß 　中\x00\x1c\x85😀Ɤ", "ab" * 30]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]


@cache
def tokenizers(name):
    return Bpe.from_file(tokenizer_path(name)), Tokenizer.from_file(
        tokenizer_path(name)
    )


def reference_encode(name, texts):
    encodings = tokenizers(name)[1].encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def reference_decode(name, ids):
    return tokenizers(name)[1].decode_batch(ids, skip_special_tokens=False)


@both_tokenizers
@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encode_and_decode_match_reference(name, texts):
    tokenizer = tokenizers(name)[0]
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == reference_encode(name, texts)
    assert tokenizer.decode(ids).to_pylist() == reference_decode(name, ids.to_pylist())


@both_tokenizers
def test_encoding_matches_reference_for_first_two_unicode_planes(name):
    code_points = [cp for cp in range(0x20000) if not 0xD800 <= cp < 0xE000]
    texts = [f"a{chr(cp) * 2}1" for cp in code_points]
    assert tokenizers(name)[0].encode(pa.array(texts)).to_pylist() == reference_encode(
        name, texts
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(Path(tokenizer_path(BYTE_TOKENIZER)).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFD"}})
    )
    with pytest.raises(ValueError, match="not supported"):
        Bpe.from_file(tmp_path / "other.json")


def build_test_lexicon(output_dir, entries):
    (output_dir / "lexicon").write_bytes(compile_lexicon(entries, entries.values()))
    return Lexicon(output_dir / "lexicon")


def test_lexicon_accepts_only_known_words(tmp_path):
    entries = {
        b"a": [1],
        b"ab": [1, 2],
        b"abc": [3],
        b"b\xff": [1, 2],
        b"\x00": [7, 7, 7],
    }
    queries = [b"abc", b"abcd", b"b", b"a", b"", b"\x00", b"b\xff", b"ab", b"c"]
    accepted, ids = build_test_lexicon(tmp_path, entries).look_up(pa.array(queries))
    assert accepted.tolist() == [word in entries for word in queries]
    assert ids.to_pylist() == [entries[word] for word in queries if word in entries]


def test_words_with_common_suffixes_share_states(tmp_path):
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"": [], b"ed": [8], b"ing": [9]}
    entries = {
        stem + suffix: [stems[stem], *suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    # One arc for each of w, t, a, l, k, e, d, i, n and g, plus two end-of-word arcs.
    assert len(build_test_lexicon(tmp_path, entries).keys) == 12


def test_digests_match_reference(spark, corpus):
    docs = samples.read_documents(corpus)
    ids = reference_encode(WORD_TOKENIZER, [text for _, text in docs])

    def digest(text):
        return sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, len(token_ids), digest(" ".join(map(str, token_ids))), digest(decoded))
        for (doc_id, _), token_ids, decoded in zip(
            docs, ids, reference_decode(WORD_TOKENIZER, ids)
        )
    ]
    assert_same_rows(collect_sorted_rows(encoding_digests(spark, corpus)), expected)


def test_byte_level_encoding_round_trips_with_small_lexicon(spark):
    docs = samples.make_documents(spark, samples.EDGE_CASE_DOCUMENTS).checkpoint()
    docs = samples.with_clashing_columns(docs, "ids", "decoded")
    codec = Codec.for_corpus(docs, tokenizers(BYTE_TOKENIZER)[0], max_words=20)
    result = codec.decode(codec.encode(docs))
    assert "Exchange" not in get_explain_plan(result)
    samples.assert_passed_through(result)
    assert all(
        decoded == (text or "")
        for text, decoded in collect_sorted_rows(result["text", "decoded"])
    )

    edge_case_ids = spark.createDataFrame(
        [(None,), ([],), ([64, None, -1, 10**6, 127],)], ["ids"]
    )
    assert collect_sorted_rows(codec.decode(edge_case_ids).select("decoded")) == [
        ("",),
        ("",),
        ("a�",),
    ]


def test_token_counts_match_reference(spark, corpus):
    docs = samples.read_documents(corpus)
    expected = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 512)
        for (doc_id, text), ids in zip(
            docs, reference_encode(BYTE_TOKENIZER, [t for _, t in docs])
        )
    ]
    assert_same_rows(collect_sorted_rows(token_counts(spark, corpus)), expected)


@pytest.mark.parametrize(
    "name, common_words", [(BYTE_TOKENIZER, 0), (WORD_TOKENIZER, 30)]
)
def test_counts_do_not_depend_on_which_words_are_broadcast(spark, name, common_words):
    docs = samples.with_clashing_columns(
        samples.make_documents(spark, samples.EDGE_CASE_DOCUMENTS)
    )
    counts = count_tokens(docs, tokenizers(name)[0], common_words).select(
        "doc_id", "n_tokens"
    )
    doc_ids, texts = zip(*samples.EDGE_CASE_DOCUMENTS)
    assert_same_rows(
        collect_sorted_rows(counts),
        list(zip(doc_ids, map(len, reference_encode(name, texts)))),
    )
