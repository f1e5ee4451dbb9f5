import math
import random
import time
import timeit
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from fieldpost.llm.attention import Architecture, Network
from fieldpost.llm.language_model import LanguageModel
from fieldpost.llm.lm_scoring import score_documents
from fieldpost.llm.queries import language_model_scores
from fieldpost.llm.subword_trees import SubwordTrees, TreeTrainer
from fieldpost.llm.subwords import read_tokenizer
from tests.llm.support import make_documents_df, make_edge_case_rows
from tests.support import sort_rows, read_table_rows

TINY_ARCHITECTURE = Architecture(
    window=6, stride=4, embeddings=8, width=4, hidden=5, classes=3
)


def make_random_network():
    num_params = len(TINY_ARCHITECTURE.initial_values(np.ones(3)))
    return Network(
        TINY_ARCHITECTURE, np.random.default_rng(0).normal(0, 0.7, num_params)
    )


def assert_baseline_matches_reference(scores, rows, is_held_out):
    tokenized_docs = [
        (doc_id, [*(text or "").encode().lower().split(), "end"])
        for doc_id, text, *_ in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total, expected_rows = counts.total(), []
    for doc_id, tokens in tokenized_docs:
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        expected_rows.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                score,
            )
        )
    for actual, expected in zip(
        sort_rows(tuple(row)[:6] for row in scores),
        sort_rows(expected_rows),
        strict=True,
    ):
        assert actual[:5] == expected[:5] and actual[5] == pytest.approx(
            expected[5], rel=1e-10
        )


def test_gradient_matches_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(1)
    inputs = rng.integers(0, 8, (5, 6))
    targets = rng.integers(0, 3, (5, 4))
    weights = rng.random((5, 4))

    def compute_loss(params):
        return -(
            Network(TINY_ARCHITECTURE, params).log_probabilities(inputs, targets)
            * weights
        ).sum()

    deltas = np.eye(len(network.values)) * 1e-6
    expected = [
        (compute_loss(network.values + delta) - compute_loss(network.values - delta))
        / 2e-6
        for delta in deltas
    ]
    assert network.gradient(inputs, targets, weights) == pytest.approx(
        expected, abs=1e-6
    )


def test_subword_probabilities_sum_to_one_and_gradients_backpropagate():
    rng = np.random.default_rng(3)
    classes = np.array([0, 0, 0, 0, 1, 1, 2])
    trees = SubwordTrees.of_counts(
        np.arange(1.0, 8), classes, TINY_ARCHITECTURE.summary
    )
    trees = SubwordTrees(
        trees.turns, trees.offsets, rng.normal(0, 0.3, trees.values.shape)
    )
    inputs = rng.integers(0, 8, (5, 6))
    ids = rng.integers(0, 7, (5, 4))
    network = make_random_network()

    def compute_log_probs(params, ids):
        test_network = Network(TINY_ARCHITECTURE, params)
        return test_network.log_probabilities(
            inputs, classes[ids]
        ) + trees.log_probabilities(test_network.summaries, ids)

    assert sum(
        np.exp(compute_log_probs(network.values, np.full_like(ids, token_id)))
        for token_id in range(7)
    ) == pytest.approx(1)
    deltas = np.eye(len(network.values)) * 1e-6
    trainer = TreeTrainer(trees, 0.01)
    expected = [
        (
            compute_log_probs(network.values - delta, ids)
            - compute_log_probs(network.values + delta, ids)
        ).sum()
        / 2e-6
        for delta in deltas
    ]
    gradient = network.gradient(
        inputs,
        classes[ids],
        np.ones((5, 4)),
        lambda summaries: trainer.learn(summaries, ids),
    )
    assert gradient == pytest.approx(expected, abs=1e-6)


def test_batch_gradient_equals_sum_of_window_gradients_as_batch_size_changes():
    network = make_random_network()
    rng = np.random.default_rng(2)
    for batch_size in (16, 16, 6, 1, 16):
        batch = (
            rng.integers(0, 8, (batch_size, 6)),
            rng.integers(0, 3, (batch_size, 4)),
            rng.random((batch_size, 4)),
        )
        expected = sum(
            make_random_network().gradient(*(array[[window]] for array in batch))
            for window in range(batch_size)
        )
        assert network.gradient(*batch) == pytest.approx(expected)


def test_predictions_are_causal_and_sum_to_one():
    network = make_random_network()
    inputs = np.array([[1, 2, 3, 4, 5, 6], [1, 2, 3, 4, 7, 6]])
    probs = np.exp(
        [
            network.log_probabilities(inputs, np.full((2, 4), target))
            for target in range(3)
        ]
    )
    assert probs.sum(axis=0) == pytest.approx(1)
    assert np.isclose(probs[0, 0], probs[0, 1], rtol=1e-9).tolist() == [
        True,
        True,
        False,
        False,
    ]


def test_windows_predict_each_token_once_without_crossing_documents():
    eos_id = 6
    pad_id = 7
    docs = [[], [1, 2, 3], [1, 2, 3, 4], [5, 4, 3, 2, 1, 0] * 200]
    model = LanguageModel(
        TINY_ARCHITECTURE,
        make_random_network().values,
        np.arange(8),
        np.arange(8) % 3,
        np.zeros(8),
    )
    ids = np.array(sum(docs, []), np.uint32)
    offsets = np.cumsum([0, *map(len, docs)])
    predicted = [[pad_id] * 3 for _ in docs]
    for batch in model.windows(ids, offsets):
        for doc_index, inputs, targets in zip(*batch):
            assert inputs.tolist() == [*predicted[doc_index][-3:], *targets[:-1]]
            predicted[doc_index] += [target for target in targets if target != pad_id]
    assert [tokens[3:] for tokens in predicted] == [[*doc, eos_id] for doc in docs]


def test_attention_learns_non_adjacent_dependencies(spark):
    """Each phrase's last word is determined by its first word, not by the preceding word."""
    phrases = ["red and cat", "blue and dog", "green and fish"]
    rng = random.Random(0)
    rows = [(doc_id, " ".join(rng.choices(phrases, k=300))) for doc_id in range(1_000)]
    rows += [
        (-1, "red and cat blue and dog " * 20),
        (-2, "red and dog blue and cat " * 20),
    ]
    scores_df = score_documents(
        make_documents_df(spark, rows).coalesce(2), col("doc_id") < 0
    )
    swapped, original = scores_df.filter("held_out").orderBy("doc_id").collect()
    assert swapped.base_score == pytest.approx(original.base_score)
    assert original.score > swapped.score + 40 and original.score > original.base_score


def test_context_disambiguates_subwords_in_same_class(spark):
    """With two classes, one is reserved for the end-of-text token, so all subwords share the other."""
    phrases = ["red cat", "blue dog"]
    rng = random.Random(0)
    rows = [(doc_id, " ".join(rng.choices(phrases, k=300))) for doc_id in range(1_000)]
    rows += [
        (-1, "red cat blue dog " * 20 + "red cat"),
        (-2, "red dog blue cat " * 20 + "red cat"),
    ]
    docs_df = make_documents_df(spark, rows).coalesce(2)
    scores_df = score_documents(
        docs_df, col("doc_id") < 0, architecture=Architecture(classes=2)
    )
    swapped, original = scores_df.filter("held_out").orderBy("doc_id").collect()
    assert original.score > swapped.score + 40


def test_sample_corpus_baseline_matches_reference_and_model_beats_unigram(
    spark, tables
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 == 2

    scores = language_model_scores(spark, tables).collect()
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(tables, "documents")
    ]
    assert_baseline_matches_reference(scores, rows, is_held_out)

    tokenizer = Tokenizer.from_str(read_tokenizer())
    counts = {False: Counter(), True: Counter()}
    for doc_id, text in rows:
        counts[is_held_out(doc_id)].update([*tokenizer.encode(text).ids, "end"])
    total = counts[False].total() + tokenizer.get_vocab_size() + 1
    unigram_score = sum(
        count * math.log10((counts[False][token] + 1) / total)
        for token, count in counts[True].items()
    )
    assert sum(row.n_subwords for row in scores if row.held_out) == counts[True].total()
    assert unigram_score < sum(row.score for row in scores if row.held_out) < 0


def test_scores_edge_case_rows_when_most_words_require_join(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows()).repartition(40)
    scores = score_documents(
        docs_df, col("doc_id") == 905, max_common_words=500
    ).collect()
    assert_baseline_matches_reference(
        scores, make_edge_case_rows(), lambda doc_id: doc_id == 905
    )
    assert all(-math.inf < row.score < 0 for row in scores)


@pytest.mark.parametrize("rows", [[], [(1, "nothing to learn from")]])
def test_empty_training_set_yields_uniform_distribution(spark, rows):
    scores = score_documents(make_documents_df(spark, rows), lit(True)).collect()
    assert_baseline_matches_reference(scores, rows, lambda doc_id: True)
    assert all(
        row.score == pytest.approx(-row.n_subwords * math.log10(49_409))
        for row in scores
    )


def test_training_step_time_does_not_scale_with_unused_embeddings():
    rng = np.random.default_rng(4)
    batch = (
        rng.integers(0, 8, (5, 6)),
        rng.integers(0, 3, (5, 4)),
        np.ones((5, 4), np.float32),
    )

    def time_training(num_embeddings):
        architecture = replace(TINY_ARCHITECTURE, embeddings=num_embeddings)
        network = Network(architecture, architecture.initial_values(np.ones(3)))
        return min(
            timeit.repeat(
                lambda: network.learn(*batch, 0.01),
                timer=time.thread_time,
                number=5,
                repeat=5,
            )
        )

    assert time_training(1 << 20) < 5 * time_training(8)


def test_sparse_updates_match_dense_rmsprop():
    network = make_random_network()
    rng = np.random.default_rng(5)
    mean_square = np.zeros_like(network.values)
    for step_count in range(1, 701):
        batch = (
            rng.choice(rng.integers(0, 8, 2), (2, 6)),
            rng.integers(0, 3, (2, 4)),
            rng.random((2, 4)),
        )
        gradient = Network(TINY_ARCHITECTURE, network.values).gradient(*batch)
        mean_square += (gradient**2 + 1e-3 - mean_square) / min(step_count, 50)
        expected = network.values - 0.01 * gradient / np.sqrt(mean_square)
        network.learn(*batch, 0.01)
        np.testing.assert_allclose(network.values, expected, rtol=0, atol=1e-12)


@pytest.mark.parametrize(
    "choices", [range(8), [6, 7]], ids=["any paths", "only empty paths"]
)
def test_tree_training_and_scoring_match_reference_traversal(choices):
    rng = np.random.default_rng(6)
    trees = SubwordTrees.of_counts(
        np.arange(1.0, 8), np.array([0, 0, 0, 0, 1, 1, 2]), TINY_ARCHITECTURE.summary
    )
    trainer = TreeTrainer(
        replace(trees, values=rng.normal(0, 0.3, trees.values.shape)), 0.01
    )
    mean_square = np.zeros(len(trees.values))
    for step_count in range(1, 61):
        ids = rng.choice(choices, 5)
        summaries = rng.normal(0, 1, (5, 8))
        params = trainer.trees.values.copy()
        log_probs = np.zeros(5)
        d_summaries = np.zeros_like(summaries)
        d_params = np.zeros_like(params)
        squared_grads = np.zeros_like(mean_square)
        for position, token_id in enumerate(ids):
            for branch in trees.turns[
                trees.offsets[token_id] : trees.offsets[token_id + 1]
            ]:
                node, is_right = divmod(branch, 2)
                error = (
                    1 / (1 + math.exp(-summaries[position] @ params[node])) - is_right
                )
                log_probs[position] += math.log(1 - abs(error))
                d_summaries[position] += error * params[node]
                d_params[node] += error * summaries[position]
                squared_grads[node] += error**2 * np.square(summaries).mean()
        mean_square += (squared_grads + 1e-3 - mean_square) / min(step_count, 50)
        assert trainer.trees.log_probabilities(summaries, ids) == pytest.approx(
            log_probs
        )
        assert trainer.learn(summaries, ids) == pytest.approx(d_summaries)
        assert trainer.trees.values == pytest.approx(
            params - 0.01 * d_params / np.sqrt(mean_square)[:, None]
        )


def test_multi_block_batch_gradient_equals_sum_of_window_gradients():
    rng = np.random.default_rng(7)
    batch = (
        rng.integers(0, 8, (150, 6)),
        rng.integers(0, 3, (150, 4)),
        rng.random((150, 4)),
    )
    expected = sum(
        make_random_network().gradient(*(array[[window]] for array in batch), np.sin)
        for window in range(150)
    )
    assert make_random_network().gradient(*batch, np.sin) == pytest.approx(expected)


@pytest.mark.filterwarnings("error::RuntimeWarning")
@pytest.mark.parametrize("scale", [0.3, 3, 30])
def test_predictions_match_reference_network_across_logit_scales(scale):
    def clipped_exp(logits):
        return np.exp(logits.clip(-25, 25))

    flat_params = make_random_network().values * scale
    rng = np.random.default_rng(8)
    inputs = rng.integers(0, 8, (150, 6))
    targets = rng.integers(0, 3, (150, 4))
    params = TINY_ARCHITECTURE.parts(flat_params)
    expected = np.zeros(targets.shape)
    for (window, position), target in np.ndenumerate(targets):
        context = params.embedding[inputs[window, position + 2 :: -1]]
        attention = clipped_exp(context @ (context[0] @ params.query_key)) * np.exp(
            params.distance_bias[: len(context)]
        )
        hidden = np.maximum(
            np.append(context[0], attention @ context / attention.sum())
            @ params.to_hidden,
            0,
        )
        exp_logits = clipped_exp(np.append(hidden[:-1], 1) @ params.output)
        expected[window, position] = math.log(exp_logits[target] / exp_logits.sum())
    assert Network(TINY_ARCHITECTURE, flat_params).log_probabilities(
        inputs, targets
    ) == pytest.approx(expected)


def test_bulk_tree_traversals_match_per_batch_traversals():
    trees = SubwordTrees.of_counts(
        np.arange(1.0, 8), np.array([0, 0, 0, 0, 1, 1, 2]), TINY_ARCHITECTURE.summary
    )
    ids = np.array([0, 3, 7, 4, 6, 7, 7, 6, 5, 3, 4, 4, 2, 1])
    for traversal, batch in zip(
        trees.walks(ids, 4), np.split(ids, [4, 8, 12]), strict=True
    ):
        np.testing.assert_equal([traversal], trees.walks(batch, len(batch)))


def test_model_pickle_round_trip_preserves_dtype_identity_and_scores():
    trees = SubwordTrees.of_counts(
        np.arange(1.0, 8), np.arange(7) % 3, TINY_ARCHITECTURE.summary
    )
    original = LanguageModel(
        TINY_ARCHITECTURE,
        TINY_ARCHITECTURE.initial_values(np.ones(3)),
        np.arange(8),
        np.arange(8) % 3,
        trees,
    )
    restored = cloudpickle.loads(cloudpickle.dumps(original))
    encoded_docs = (np.arange(6), np.array([0, 2, 6]))
    assert restored.values.dtype is restored.trees.values.dtype is np.dtype(np.float32)
    assert (
        restored.log10_probabilities(*encoded_docs).tolist()
        == original.log10_probabilities(*encoded_docs).tolist()
    )
