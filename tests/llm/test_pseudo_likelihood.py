"""Test the masked language model's probabilities, gradients and use of bidirectional context."""

import pickle
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from levyline.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from levyline.llm.window_network import NetworkShape, WindowNetwork
from tests.llm.corpora import make_documents_df, make_edge_case_rows, words_of

SMALL_MODEL_SHAPE = NetworkShape(reach=2, classes=4, embedding=3, hidden=5)


def generate_paired_text(seed, n_pairs=300):
    """Generate synthetic word pairs in which, for example, "answer7" always follows "ask7"."""
    rng = random.Random(seed)
    return " ".join(
        f"ask{pair_id} answer{pair_id}" for pair_id in rng.choices(range(20), k=n_pairs)
    )


@pytest.fixture
def network():
    n_weights = len(WindowNetwork(SMALL_MODEL_SHAPE).weights)
    return WindowNetwork(
        SMALL_MODEL_SHAPE, np.random.default_rng(0).normal(0, 0.5, n_weights)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(seed, generate_paired_text(seed)) for seed in range(1500)]
    rows.append((-1, " ".join(f"rare{i}" for i in range(900))))
    return train_masked_model(
        make_documents_df(spark, rows), NetworkShape(classes=8), listed_words=500
    )


def test_hierarchical_softmax_sums_to_one(network):
    tokens = np.arange(SMALL_MODEL_SHAPE.n_tokens)[::-1]
    contexts = np.tile([1, SMALL_MODEL_SHAPE.n_tokens, 7, 7], (len(tokens), 1))
    assert np.exp(network.log_probabilities(contexts, tokens)).sum() == pytest.approx(1)


def test_context_excludes_target_token_and_respects_document_boundaries():
    contexts = SMALL_MODEL_SHAPE.contexts(
        np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4])
    )
    assert contexts.tolist() == [
        [16, 16, 2, 3],
        [16, 1, 3, 16],
        [1, 2, 16, 16],
        [16] * 4,
    ]


def test_gradient_matches_finite_differences(network):
    tokens = np.random.default_rng(1).integers(0, SMALL_MODEL_SHAPE.n_tokens, 40)
    contexts = SMALL_MODEL_SHAPE.contexts(tokens, np.array([0, 25, 40]))

    def compute_loss(weights):
        return (
            -WindowNetwork(SMALL_MODEL_SHAPE, weights)
            .log_probabilities(contexts, tokens)
            .mean()
        )

    perturbations = 1e-6 * np.eye(len(network.weights))
    numerical_gradient = [
        (compute_loss(network.weights + delta) - compute_loss(network.weights - delta))
        / 2e-6
        for delta in perturbations
    ]
    assert network.gradient(contexts, tokens) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_broadcast_weights_restore_native_dtype_and_give_same_gradient(network):
    restored_network = WindowNetwork(
        SMALL_MODEL_SHAPE, pickle.loads(pickle.dumps(network.weights))
    )
    assert restored_network.to_hidden.dtype is network.weights.dtype
    tokens = np.arange(SMALL_MODEL_SHAPE.n_tokens)
    contexts = SMALL_MODEL_SHAPE.contexts(tokens, np.array([0, len(tokens)]))
    assert np.array_equal(
        restored_network.gradient(contexts, tokens), network.gradient(contexts, tokens)
    )


def test_predicts_words_from_left_and_right_context(model):
    tokens, _, offsets = model.lexicon.encode(pa.array([generate_paired_text(9999)]))
    probabilities = np.exp(
        model.network.log_probabilities(
            model.network.shape.contexts(tokens, offsets), tokens
        )
    )
    assert probabilities[0::2].mean() > 0.8 and probabilities[1::2].mean() > 0.8


def test_lexicon_counts_all_words_and_word_probabilities_sum_to_one_per_token(model):
    assert model.lexicon.token_counts.sum() == 1500 * 600 + 900 + 16
    vocabulary_text = " ".join(
        [*set(generate_paired_text(0).split()), *(f"rare{i}" for i in range(900))]
    )
    tokens, word_log_probs, _ = model.lexicon.encode(pa.array([vocabulary_text]))
    probability_mass = np.bincount(tokens, np.exp(word_log_probs), 64)
    probability_mass[48:] += np.exp(model.lexicon.unlisted_log_shares)
    assert probability_mass == pytest.approx(np.ones(64))


def test_scores_are_independent_of_vocabulary_size(spark):
    rows = [(doc_id, f"word{doc_id} " * (1 + doc_id // 5)) for doc_id in range(60)]
    extra_rows = [
        (None, "word7 word9 word7 unseen"),
        (None, "word30"),
        rows[20],
        (20, None),
    ]

    def compute_scores(vocabulary_size):
        trained_model = train_masked_model(
            make_documents_df(spark, rows), SMALL_MODEL_SHAPE, vocabulary_size, epochs=0
        )
        scores_df = score_pseudo_likelihood(
            make_documents_df(spark, rows + extra_rows), trained_model
        )
        return [
            row.pseudo_log_likelihood
            for row in scores_df.orderBy("doc_id", "n_tokens").collect()
        ]

    assert compute_scores(13) == pytest.approx(compute_scores(60), rel=1e-6)


def test_held_out_text_has_much_lower_perplexity_than_shuffled_text(spark, model):
    words = generate_paired_text(9999).split()
    shuffled_words = random.Random(0).sample(words, len(words))
    scores_df = score_pseudo_likelihood(
        make_documents_df(spark, enumerate(map(" ".join, (words, shuffled_words)))),
        model,
    )
    original_row, shuffled_row = sorted(scores_df.collect())
    assert original_row.pseudo_perplexity < 1.5 and shuffled_row.pseudo_perplexity > 40
    assert original_row.pseudo_log_likelihood == pytest.approx(
        -600 * np.log(original_row.pseudo_perplexity)
    )


@pytest.mark.parametrize("corpus", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_training_and_scoring_handle_empty_and_edge_case_input(spark, corpus):
    trained_model = train_masked_model(
        make_documents_df(spark, corpus), SMALL_MODEL_SHAPE, averagings=1
    )
    scores = score_pseudo_likelihood(
        make_documents_df(spark, make_edge_case_rows()), trained_model
    ).collect()
    assert Counter(row[:2] for row in scores) == Counter(
        (doc_id, len(words_of(text))) for doc_id, text in make_edge_case_rows()
    )
    for row in scores:
        assert (
            1 <= row.pseudo_perplexity < np.inf
            if row.n_tokens
            else row[2:] == (0, None)
        )
    assert (
        score_pseudo_likelihood(make_documents_df(spark, []), trained_model).collect()
        == []
    )
