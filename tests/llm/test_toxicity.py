"""Test the GRU toxicity classifier's gradients, window pooling and held-out accuracy."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from emberquake.llm import gru, window_classifier
from emberquake.llm.corpus import load_labels
from emberquake.llm.queries import toxicity_scores
from emberquake.llm.toxicity import fit_toxicity_model, score_toxicity
from emberquake.sources.tables import create_local_table
from tests.llm import samples
from tests.support import assert_same_rows, collect_sorted_rows

# Made-up insults.
INSULTS = ("grumbleworts", "grumblewit", "snarfnozzle", "snarfnit")


def labelled_corpus(num_docs):
    """Generate documents and labels, inserting two insults into every third document."""
    rng, docs = random.Random(0), []
    for doc_id in range(num_docs):
        words = samples.random_prose(doc_id, rng.randint(5, 90)).split()
        for insult in rng.choices(INSULTS, k=0 if doc_id % 3 else 2):
            words.insert(rng.randint(0, len(words)), insult)
        docs.append((doc_id, " ".join(words)))
    return docs, [(doc_id, None, int(doc_id % 3 == 0)) for doc_id in range(num_docs)]


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def score(spark):
    docs, labels = labelled_corpus(300)
    labels = create_local_table(spark, labels, "doc_id long, quality int, toxic int")
    model = fit_toxicity_model(samples.make_documents(spark, docs), labels)

    def score_texts(*texts):
        docs = samples.with_clashing_columns(
            samples.make_documents(spark, enumerate(texts)), "toxicity"
        )
        scored = score_toxicity(docs, model)
        samples.assert_passed_through(scored)
        return [
            toxicity
            for _, toxicity in collect_sorted_rows(scored.select("doc_id", "toxicity"))
        ]

    return score_texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = gru.Weights(
        *(weight.astype(float) for weight in gru.initial_weights(3, 2, rng))
    )
    embeddings = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 5, 3, 1]
    gradients, d_embeddings = gru.backward(
        weights, gru.forward(weights, embeddings, mask, True), d_logits
    )
    for values, gradient in zip((*weights, embeddings), (*gradients, d_embeddings)):
        for index in np.ndindex(values.shape):
            before = gru.forward(weights, embeddings, mask).logits @ d_logits
            values[index] += 1e-7
            after = gru.forward(weights, embeddings, mask).logits @ d_logits
            assert (after - before) / 1e-7 == pytest.approx(gradient[index], abs=1e-4)


def test_document_is_toxic_if_any_window_is_toxic():
    logits = np.array([-1.0, 2.0, -3.0, 0.5, -2000.0, 2000.0])
    offsets = np.array([0, 1, 4, 5, 6])
    pooled, gradients = window_classifier.pool_windows(logits, offsets)
    assert pooled[:2] == pytest.approx(
        [-1, np.log(np.prod(1 + np.exp(logits[1:4]) / 3) - 1)]
    )
    assert np.isfinite([*pooled, *gradients]).all()
    for window in range(4):
        perturbed, _ = window_classifier.pool_windows(
            logits + 1e-6 * np.eye(6)[window], offsets
        )
        assert (perturbed - pooled).sum() / 1e-6 == pytest.approx(
            gradients[window], abs=1e-4
        )


def test_detects_insults_at_any_position_in_long_text(score):
    words = samples.random_prose(1000, 103).split()
    texts = [
        " ".join([*words[:i], *INSULTS[:2], *words[i:]]) for i in range(len(words) + 1)
    ]
    long_text = samples.random_prose(1001, 20_000)
    *toxic_scores, clean_score, long_clean_score = score(
        *texts, f"{long_text} {' '.join(INSULTS)}", " ".join(words), long_text
    )
    assert max(clean_score, long_clean_score) < 0.5 < min(toxic_scores)


def test_character_features_generalize_to_unseen_spellings(score):
    unseen_score, clean_score = score(
        "kalo GRUMBLEWORTZ mi snarfnozzles", "kalo PLEASANTNESS mi sunflowers"
    )
    assert clean_score < 0.5 < unseen_score


def test_text_without_words_scores_zero(score):
    assert score(None, "", " ?! ") == [0, 0, 0]


def test_every_row_gets_a_score(spark, corpus):
    rows = collect_sorted_rows(toxicity_scores(spark, corpus))
    expected = [
        (doc_id, is_held_out(doc_id)) for doc_id, _ in samples.read_documents(corpus)
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for *_, score, predicted in rows
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    docs, labels = labelled_corpus(60)
    flipped_labels = [
        (doc_id, None, toxic ^ is_held_out(doc_id)) for doc_id, _, toxic in labels
    ]
    original_scores, flipped_scores = (
        toxicity_scores(
            spark,
            samples.write_corpus(tmp_path_factory.mktemp("corpus"), docs, label_rows),
        )
        for label_rows in (labels, flipped_labels)
    )
    assert collect_sorted_rows(original_scores) == collect_sorted_rows(flipped_scores)


def test_classifies_held_out_documents(spark, tables_of):
    corpus_dir = tables_of("sf0.1")
    held_out = toxicity_scores(spark, corpus_dir).filter("held_out")
    held_out = held_out.join(load_labels(spark, corpus_dir), "doc_id")
    confusion_matrix = Counter(
        collect_sorted_rows(held_out.select("toxic", "predicted"))
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
