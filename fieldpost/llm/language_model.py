"""Train the attention model on a full corpus of subword ids and use it to score texts.

A subword's probability is the product of its class probability, from the network, and its probability within the
class, from the trees (Goodman, "Classes for fast maximum entropy training", 2001). Both are conditioned on the context
and trained jointly. Training runs for one epoch, split into a few phases: each task trains on its own partition, and
Spark averages the tasks' parameters. A failed task is simply retried.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64
from tokenizers import Tokenizer

from fieldpost.llm.attention import (
    Architecture,
    Network,
    disable_ufunc_buffering,
    with_builtin_dtypes,
)
from fieldpost.llm.batches import (
    slice_batches,
    from_binary,
    lengths_to_offsets,
    offsets_to_segment_ids,
    positions_in_segments,
)
from fieldpost.llm.subword_trees import SubwordTrees, TreeTrainer
from fieldpost.llm.subwords import end_of_word_suffix
from fieldpost.llm.tasks import sum_over_partitions

# Each phase's end, in sixteenths of the corpus, and its learning rate. Early phases are short so that the tasks
# converge on a shared representation before they train independently for longer.
PHASES = ((1, 0.02), (3, 0.01), (8, 0.006), (16, 0.002))

_SLICE_BYTES = 4 << 20
_WINDOWS_PER_STEP = 128
# Values that do not depend on the parameters are precomputed for several steps at once.
_WINDOWS_PER_BATCH = 16 * _WINDOWS_PER_STEP


@dataclass(frozen=True)
class LanguageModel:
    """Network parameters, each token id's embedding row and class, and the trees that predict a token within its class.

    Two special ids follow the tokenizer's own: end-of-sequence (EOS) and padding. Padding is never predicted.
    """

    architecture: Architecture
    values: np.ndarray
    rows: np.ndarray
    classes: np.ndarray
    trees: SubwordTrees

    def __setstate__(self, state: dict) -> None:
        vars(self).update(with_builtin_dtypes(state))

    @property
    def padding(self) -> int:
        return len(self.rows) - 1

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(self.padding)

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text's token ids followed by EOS."""
        network = Network(self.architecture, self.values)
        totals = np.zeros(len(offsets) - 1)
        for text_indices, inputs, targets in self.windows(ids, offsets):
            classes = self.classes.take(targets)
            log_probs = np.empty(targets.shape)
            summaries = np.empty(
                (*targets.shape, self.architecture.summary), self.values.dtype
            )
            with disable_ufunc_buffering():
                for step in _steps(len(text_indices)):
                    log_probs[step] = network.log_probabilities(
                        inputs[step], classes[step]
                    )
                    summaries[step] = network.summaries
            log_probs += self.trees.log_probabilities(summaries, targets)
            np.add.at(
                totals,
                text_indices,
                (log_probs * (targets != self.padding)).sum(axis=1),
            )
        return totals / math.log(10)

    def windows(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        shuffle_rng: np.random.Generator | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of overlapping windows as (text indices, input embedding rows, target ids)."""
        window = self.architecture.window
        stride = self.architecture.stride
        lengths = np.diff(offsets)
        padded_ids = np.insert(ids, np.repeat(offsets, window + 1), self.padding)
        text_starts = offsets[:-1] + (window + 1) * np.arange(1, len(offsets))
        padded_ids[text_starts + lengths] = self.padding - 1
        window_offsets = lengths_to_offsets(lengths // stride + 1)
        text_indices = offsets_to_segment_ids(window_offsets)
        window_starts = (
            text_starts[text_indices]
            + stride * (positions_in_segments(window_offsets) + 1)
            - (window + 1)
        )
        order = (
            shuffle_rng.permutation(len(window_starts))
            if shuffle_rng
            else np.arange(len(window_starts))
        )
        all_windows = sliding_window_view(padded_ids, window + 1)
        for start in range(0, len(order), _WINDOWS_PER_BATCH):
            batch_indices = order[start : start + _WINDOWS_PER_BATCH]
            spans = all_windows[window_starts[batch_indices]]
            yield text_indices[batch_indices], self.rows.take(spans[:, :-1]), spans[
                :, -stride:
            ].astype(np.intp)


def stored_id_type(tokenizer: Tokenizer) -> np.dtype:
    """Return the smallest unsigned dtype that fits the tokenizer's ids plus the EOS and padding ids."""
    return np.min_scalar_type(max(tokenizer.get_vocab().values()) + 2)


def train_language_model(
    encoded_df: DataFrame,
    tokenizer: Tokenizer,
    architecture: Architecture = Architecture(),
) -> LanguageModel:
    """Train on every row of ``encoded_df``, whose binary ``ids`` column holds the tokenizer's ids as ``stored_id_type``.

    The input is scanned once per phase, so it should be materialised. With empty input, all ids are equally likely.
    """
    vocab = tokenizer.get_vocab()
    id_type = stored_id_type(tokenizer)
    eos_id = max(vocab.values()) + 1

    def count_ids(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(eos_id + 1)
        for batch in slice_batches(batches, "ids", _SLICE_BYTES):
            counts += np.append(
                np.bincount(from_binary(batch["ids"], id_type)[0], minlength=eos_id),
                batch.num_rows,
            )
        return counts

    counts = sum_over_partitions(encoded_df.select("ids"), count_ids, eos_id + 1)
    model = _init_unigram_model(
        counts + 1, vocab, end_of_word_suffix(tokenizer), architecture
    )
    bucket = pmod(xxhash64("ids"), lit(16))
    start_bucket = 0
    for end_bucket, learning_rate in PHASES:
        model = _train_phase(
            encoded_df.filter(bucket.between(start_bucket, end_bucket - 1)),
            model,
            learning_rate,
        )
        start_bucket = end_bucket
    return model


def log10_probability(ids: Column | str, model: LanguageModel) -> Column:
    """Score a column of token ids. The model is serialised in the task closure; its size is fixed by the vocabulary."""

    @arrow_udf("double")
    def score(encoded_texts: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"ids": encoded_texts})], "ids", _SLICE_BYTES
        )
        scores = (
            model.log10_probabilities(*from_binary(batch["ids"], model.id_type))
            for batch in batches
        )
        return pa.array(np.concatenate([[], *scores]))

    return score(ids)


def _steps(num_windows: int) -> list[slice]:
    return [
        slice(start, start + _WINDOWS_PER_STEP)
        for start in range(0, num_windows, _WINDOWS_PER_STEP)
    ]


def _init_unigram_model(
    counts: np.ndarray,
    vocab: dict[str, int],
    word_suffix: str,
    architecture: Architecture,
) -> LanguageModel:
    """Initialise a unigram model from token counts.

    Each class is an alphabetical range of subwords covering an equal share of the corpus. Word-final subwords are
    sorted separately, and EOS has its own class. Frequent subwords get dedicated embeddings, and rare ones share.
    """
    sorted_ids = [
        vocab[token]
        for token in sorted(
            vocab, key=lambda token: (token.endswith(word_suffix), token)
        )
    ]
    cdf_midpoints = (np.cumsum(counts[sorted_ids]) - counts[sorted_ids] / 2) / counts[
        sorted_ids
    ].sum()
    classes = np.full(len(counts), architecture.classes - 1)
    classes[sorted_ids] = cdf_midpoints * (architecture.classes - 1)
    class_counts = np.bincount(classes, counts)

    ranks = np.argsort(np.argsort(-counts, kind="stable")) + 1
    num_dedicated = architecture.embeddings * 7 // 8
    embedding_rows = np.where(
        ranks < num_dedicated,
        ranks,
        num_dedicated + ranks % (architecture.embeddings - num_dedicated),
    )
    lookup_tables = (np.append(table, 0) for table in (embedding_rows, classes))
    trees = SubwordTrees.of_counts(counts, classes, architecture.summary)
    return LanguageModel(
        architecture,
        architecture.initial_values(class_counts / counts.sum()),
        *lookup_tables,
        trees,
    )


def _train_phase(
    encoded_df: DataFrame, model: LanguageModel, learning_rate: float
) -> LanguageModel:
    """Train a copy of ``model`` in each task and average the parameter updates, weighted by each task's token count.

    Internal tree nodes that a task never visits have zero updates, which compress well in the shuffle.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        network = Network(model.architecture, model.values)
        shuffle_rng = np.random.default_rng(0)
        num_tokens = 0
        tree_trainer = TreeTrainer(model.trees, learning_rate)
        for batch in slice_batches(batches, "ids", _SLICE_BYTES):
            for _, inputs, targets in model.windows(
                *from_binary(batch["ids"], model.id_type), shuffle_rng
            ):
                classes = model.classes.take(targets)
                loss_mask = (targets != model.padding).astype(np.float32)
                paths_by_step = model.trees.walks(
                    targets, _WINDOWS_PER_STEP * model.architecture.stride
                )
                with disable_ufunc_buffering():
                    for step, paths in zip(
                        _steps(len(targets)), paths_by_step, strict=True
                    ):
                        network.learn(
                            inputs[step],
                            classes[step],
                            loss_mask[step],
                            learning_rate,
                            partial(tree_trainer.follow, paths),
                        )
                num_tokens += int(loss_mask.sum())
        deltas = (
            network.values - model.values,
            (tree_trainer.trees.values - model.trees.values).ravel(),
        )
        return np.concatenate([*deltas, [1]], dtype=np.float64) * num_tokens

    weighted_sums = sum_over_partitions(
        encoded_df.select("ids"),
        train_partition,
        len(model.values) + model.trees.values.size + 1,
    )
    network_delta, tree_delta = np.split(
        (weighted_sums[:-1] / max(weighted_sums[-1], 1)).astype(np.float32),
        [len(model.values)],
    )
    trees = replace(
        model.trees,
        values=model.trees.values + tree_delta.reshape(model.trees.values.shape),
    )
    return replace(model, values=model.values + network_delta, trees=trees)
