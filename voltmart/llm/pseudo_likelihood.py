"""Pseudo-log-likelihood scoring: the sum of each token's log probability given its left and right context.

The score measures how typical a document is of a corpus. The model uses a class-factored softmax:
P(token | window) = P(class | window) * P(token | class). The most frequent tokens have dedicated
classes, and the rest are bucketed by prefix. A window network predicts the first factor. It is trained
on every document, using data-parallel replicas with parameter averaging. The second factor comes from
exact corpus token counts. Counts of common tokens are broadcast, and the rest are joined in at
scoring time.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmart.llm.tokens import Tokens
from voltmart.llm.window_network import Adagrad, WindowNetwork
from voltmart.llm.workers import (
    as_strings,
    iter_chunks,
    prepare_workers,
    encode_utf8,
    with_text_udf,
)
from voltmart.sources.storage import materialize

DEDICATED_CLASSES = 64

# A token's key is its hash with the low bits replaced by its spelling class (a hash bucket of its prefix).
SPELLING_CLASSES = 64

# Number of tokens with a dedicated embedding. All others share the embedding of their spelling class.
DEDICATED_EMBEDDINGS = 2048

# Minimum relative frequency of a common token. Bounds the number of tokens a single task has to rank.
MIN_COMMON_FREQUENCY = 1e-7

# Smoothing pseudocount for out-of-vocabulary tokens.
UNSEEN_PSEUDOCOUNT = 0.5

CHUNK_BYTES = 1 << 20
COUNT_BATCH_SIZE = 1 << 21
STEP_TOKENS = 1024

_PARTIAL_SCORE_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "known": pa.float64(), "rare_keys": pa.list_(pa.int64())}
)


class _Examples(NamedTuple):
    tokens: Tokens
    keys: np.ndarray
    ranks: np.ndarray
    contexts: np.ndarray
    classes: np.ndarray


@dataclass(frozen=True)
class _Lexicon:
    """Common tokens sorted by descending count, plus the total count of each class."""

    keys: pd.Index
    counts: np.ndarray
    class_counts: np.ndarray
    reach: int

    def examples(self, texts: pa.BinaryArray) -> _Examples:
        """Build one example per token, including its context window. Rare tokens have rank -1."""
        tokens, keys = _tokenize_with_keys(texts)
        ranks = self.keys.get_indexer(keys)
        spelling_classes = keys % SPELLING_CLASSES

        def encode_tokens(top_k: int) -> np.ndarray:
            return np.where(
                (ranks >= 0) & (ranks < top_k),
                SPELLING_CLASSES + ranks,
                spelling_classes,
            ).astype(np.int32)

        input_ids = encode_tokens(DEDICATED_EMBEDDINGS)
        pad_id = SPELLING_CLASSES + DEDICATED_EMBEDDINGS
        context_ids = [
            tokens.beside(input_ids, offset, pad_id)
            for offset in range(-self.reach, self.reach + 1)
            if offset
        ]
        return _Examples(
            tokens,
            keys,
            ranks,
            np.column_stack(context_ids),
            encode_tokens(DEDICATED_CLASSES),
        )


@dataclass(frozen=True)
class MaskedModel:
    """Masked language model. ``token_counts`` holds every token's ``key`` and ``count``, so it grows with the corpus."""

    network: WindowNetwork
    lexicon: _Lexicon
    token_counts: DataFrame


def train_masked_model(
    docs: DataFrame,
    window_radius: int = 2,
    embedding_dim: int = 16,
    hidden_units: int = 32,
    epochs: int = 1,
    split_weights: Sequence[int] = (1, 7),
    learning_rate: float = 0.1,
    broadcast_tokens: int = 1 << 18,
    seed: int = 0,
    text: str = "text",
) -> MaskedModel:
    """Count all tokens, then train on every token of every document for ``epochs`` epochs.

    The context window spans ``window_radius`` tokens on each side. Each epoch splits the documents by
    ``split_weights`` and averages the per-task replicas after each split, so the result depends on the
    input partitioning. ``broadcast_tokens`` limits the broadcast size and does not affect scores. Null and
    blank texts are ignored, and empty input yields a model that treats all tokens as equally likely.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(encode_utf8(text).alias("text"))
    counts = (
        texts.mapInArrow(_count_keys, "key bigint, count bigint")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    counts = materialize(counts)
    lexicon = _build_lexicon(
        counts, max(broadcast_tokens, DEDICATED_EMBEDDINGS), window_radius
    )

    num_embeddings = SPELLING_CLASSES + DEDICATED_EMBEDDINGS + 1
    priors = lexicon.class_counts / lexicon.class_counts.sum()
    network = WindowNetwork.untrained(
        num_embeddings, 2 * window_radius, embedding_dim, hidden_units, priors, seed
    )
    lexicon_bc = spark.sparkContext.broadcast(lexicon)
    for epoch in range(epochs):
        bucket = F.pmod(
            F.xxhash64(F.lit(seed), F.lit(epoch), "text"), F.lit(sum(split_weights))
        )
        for start, stop in pairwise(accumulate(split_weights, initial=0)):
            network = _train_and_average(
                texts.where(bucket.between(start, stop - 1)),
                network,
                lexicon_bc,
                learning_rate,
            )
    return MaskedModel(network, lexicon, counts)


def score_documents(
    docs: DataFrame, model: MaskedModel, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score each row's full text, returning ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``perplexity``.

    ``log_likelihood`` is the sum of the conditional log probabilities, and ``perplexity`` is the exponential
    of their negative mean. Null and blank texts get 0 tokens, a log-likelihood of 0 and a null perplexity.
    Rows with duplicate or null ids are scored independently.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast((model.network, model.lexicon))
    inputs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    partial_scores = with_text_udf(
        inputs,
        "partial",
        "text",
        lambda texts: _compute_partial_scores(texts, *model_bc.value),
        _PARTIAL_SCORE_TYPE,
        CHUNK_BYTES,
    )
    partial_scores = materialize(
        partial_scores.select(
            F.monotonically_increasing_id().alias("row_key"), "doc_id", "partial.*"
        )
    )

    rare_tokens = partial_scores.select(
        "row_key", F.explode("rare_keys").alias("key")
    ).join(model.token_counts, "key", "left")
    # Sum as decimals so the result does not depend on aggregation order.
    log_count = F.log(F.coalesce("count", F.lit(UNSEEN_PSEUDOCOUNT))).cast(
        "decimal(18,9)"
    )
    rare_tokens = rare_tokens.groupBy("row_key").agg(
        F.sum(log_count).cast("double").alias("rare")
    )
    log_likelihood = F.col("known") + F.coalesce("rare", F.lit(0.0))
    perplexity = F.exp(-F.try_divide(log_likelihood, "n_tokens"))
    joined = partial_scores.join(rare_tokens, "row_key", "left")
    return joined.select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("log_likelihood"),
        perplexity.alias("perplexity"),
    )


def _tokenize_with_keys(texts: pa.BinaryArray) -> tuple[Tokens, np.ndarray]:
    tokens = Tokens.of(as_strings(texts), prefix_lengths=[2])
    mask = np.uint64(SPELLING_CLASSES - 1)
    return tokens, (tokens.hashes & ~mask | tokens.prefix_hashes[0] & mask).view(
        np.int64
    )


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(chunks: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            pa.chunked_array(chunks, pa.int64()).value_counts().flatten(),
            ["key", "count"],
        )

    buffer = []
    for batch in batches:
        buffer += (
            _tokenize_with_keys(texts)[1]
            for texts in iter_chunks(batch["text"], CHUNK_BYTES)
        )
        if sum(map(len, buffer)) >= COUNT_BATCH_SIZE:
            yield aggregate_counts(buffer)
            buffer = []
    yield aggregate_counts(buffer)


def _build_lexicon(counts: DataFrame, max_size: int, window_radius: int) -> _Lexicon:
    class_counts = np.full(SPELLING_CLASSES + DEDICATED_CLASSES, UNSEEN_PSEUDOCOUNT)
    for spelling_class, total in (
        counts.groupBy(F.pmod("key", F.lit(SPELLING_CLASSES)))
        .agg(F.sum("count"))
        .collect()
    ):
        class_counts[spelling_class] += total
    eligible = counts.where(
        F.col("count") >= float(class_counts.sum()) * MIN_COMMON_FREQUENCY
    )
    common_tokens = eligible.orderBy(F.desc("count"), "key").limit(max_size).toArrow()
    keys = common_tokens["key"].to_numpy()
    common_counts = common_tokens["count"].to_numpy()
    for rank, (key, count) in enumerate(zip(keys[:DEDICATED_CLASSES], common_counts)):
        class_counts[key % SPELLING_CLASSES] -= count
        class_counts[SPELLING_CLASSES + rank] = count
    return _Lexicon(pd.Index(keys), common_counts, class_counts, window_radius)


def _train_and_average(
    texts: DataFrame,
    network: WindowNetwork,
    lexicon_bc: Broadcast,
    learning_rate: float,
) -> WindowNetwork:
    """Train one replica per partition and average their parameters, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimizer = Adagrad(network, learning_rate)
        rng = np.random.default_rng(0)
        tokens_seen = 0
        for batch in batches:
            for examples in map(
                lexicon_bc.value.examples, iter_chunks(batch["text"], CHUNK_BYTES)
            ):
                order = rng.permutation(len(examples.keys))
                for start in range(0, len(order), STEP_TOKENS):
                    minibatch = order[start : start + STEP_TOKENS]
                    optimizer.step(
                        examples.contexts.take(minibatch, axis=0),
                        examples.classes[minibatch],
                    )
                tokens_seen += len(order)
        if tokens_seen:
            yield pa.record_batch(
                {"seen": [tokens_seen], "parameters": [optimizer.network.flattened()]}
            )

    replicas = texts.mapInArrow(
        train_partition, "seen bigint, parameters array<float>"
    ).select("seen", F.posexplode("parameters"))
    means = (
        replicas.groupBy("pos")
        .agg(F.expr("sum(double(col) * seen) / sum(seen)"))
        .toArrow()
        .sort_by("pos")
    )
    return network.with_parameters(means[1].to_numpy()) if means.num_rows else network


def _compute_partial_scores(
    texts: pa.BinaryArray, network: WindowNetwork, lexicon: _Lexicon
) -> pa.StructArray:
    """Compute each text's log-likelihood without the rare tokens' log counts, and list their keys for a later join."""
    tokens, keys, ranks, contexts, classes = lexicon.examples(texts)
    log_probs = np.log(
        np.append(lexicon.counts, 1)[ranks] / lexicon.class_counts[classes]
    )
    for start in range(0, len(keys), STEP_TOKENS):
        minibatch = slice(start, start + STEP_TOKENS)
        log_probs[minibatch] += network.log_probabilities(
            contexts[minibatch], classes[minibatch]
        )
    rare_indices = np.flatnonzero(ranks < 0)
    rare_keys = pa.ListArray.from_arrays(
        np.searchsorted(rare_indices, tokens.borders), keys[rare_indices]
    )
    return pa.StructArray.from_arrays(
        [tokens.counts, tokens.sum_per_text(log_probs), rare_keys],
        _PARTIAL_SCORE_TYPE.names,
    )
