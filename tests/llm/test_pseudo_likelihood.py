"""Test the masked language model's gradient, probability normalization and use of bidirectional context."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    sort_nulls_first,
    generate_words,
    build_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import collect_dicts, read_table_rows, collect_sorted_tuples
from voltmart.llm.jobs import pseudo_likelihood_scores
from voltmart.llm.pseudo_likelihood import score_documents, train_masked_model
from voltmart.llm.window_network import WindowNetwork

WORD_CYCLE = generate_words(30)


def test_gradient_matches_finite_difference():
    rng = np.random.default_rng(0)
    template = WindowNetwork.untrained(7, 4, 3, 5, np.full(6, 1 / 6), seed=0)
    network, direction = (
        WindowNetwork(*(rng.normal(size=param.shape) for param in template))
        for _ in range(2)
    )
    examples = rng.integers(0, 7, (20, 4)), rng.integers(0, 6, 20)

    def compute_loss(step: float) -> float:
        perturbed = WindowNetwork(
            *(param + step * delta for param, delta in zip(network, direction))
        )
        return -perturbed.log_probabilities(*examples).sum()

    directional_derivative = (
        network.gradient(*examples).flattened() @ direction.flattened()
    )
    assert directional_derivative == pytest.approx(
        (compute_loss(1e-6) - compute_loss(-1e-6)) / 2e-6, rel=1e-5
    )


def test_bidirectional_context_predicts_held_out_text_but_not_shuffled_text(spark):
    rng = Random(0)
    texts = [
        " ".join((WORD_CYCLE * 3)[start : start + rng.randint(2, 40)])
        for start in list(range(30)) * 100
    ]
    model = train_masked_model(documents(spark, enumerate(texts)), epochs=2)
    held_out = [
        WORD_CYCLE * 4,
        WORD_CYCLE[3:6],
        rng.sample(WORD_CYCLE, 30),
        generate_words(30, seed=9),
    ]
    scores = collect_sorted_tuples(
        score_documents(documents(spark, enumerate(map(" ".join, held_out))), model)
    )
    long, short, shuffled, out_of_vocab = (perplexity for *_, perplexity in scores)
    # With left context only, the first of three words alone would raise perplexity to 30 ** (1 / 3), which exceeds 3.
    assert long < 1.5 and short < 2.5 and 30 < shuffled < out_of_vocab


def test_counts_all_tokens_and_scores_rare_tokens_exactly(spark):
    words = sorted(set(generate_words(3000)))
    corpus = [word for rank, word in enumerate(words) for _ in range(1 + rank % 4)]
    docs = documents(
        spark, enumerate(" ".join(corpus[start::50]) for start in range(50))
    )
    join_model, broadcast_model = (
        train_masked_model(docs, broadcast_tokens=size) for size in (1, 10_000)
    )
    assert sorted(
        count for (count,) in collect_sorted_tuples(join_model.token_counts, "count")
    ) == sorted(Counter(corpus).values())

    single_word_docs = documents(spark, enumerate(words))
    join_scores, broadcast_scores = (
        [
            row[2]
            for row in collect_sorted_tuples(score_documents(single_word_docs, model))
        ]
        for model in (join_model, broadcast_model)
    )
    assert len(join_model.lexicon.keys) < len(words) and join_scores == pytest.approx(
        broadcast_scores, abs=1e-4
    )
    assert 0.98 < sum(map(math.exp, join_scores)) < 1

    text = " ".join(words[:40])
    examples = broadcast_model.lexicon.examples(pa.array([text.encode()]))
    in_class_probs = (
        np.array([corpus.count(word) for word in words[:40]])
        / broadcast_model.lexicon.class_counts[examples.classes]
    )
    expected = (
        broadcast_model.network.log_probabilities(examples.contexts, examples.classes)
        + np.log(in_class_probs)
    ).sum()
    assert score_documents(
        documents(spark, [(1, text)]), join_model
    ).first().log_likelihood == pytest.approx(expected)


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, build_edge_case_rows()))
    scores = collect_sorted_tuples(score_documents(docs, train_masked_model(docs)))
    lengths = [0, 0, 0, 1, 2, 4, 16, 11, 1, 80_000, 3, 3, 5, 4, 1, 0]
    assert [row[:2] for row in scores] == sort_nulls_first(
        (row[0], length) for row, length in zip(build_edge_case_rows(), lengths)
    )
    for _, length, log_likelihood, perplexity in scores:
        assert (
            perplexity == pytest.approx(math.exp(-log_likelihood / length))
            and log_likelihood < 0
            if length
            else log_likelihood == 0
        )


def test_repetitive_low_quality_sample_documents_have_low_perplexity(spark, sample_dir):
    perplexity = {
        row["doc_id"]: row["perplexity"]
        for row in collect_dicts(pseudo_likelihood_scores(spark, sample_dir))
    }
    assert len(perplexity) == len(read_table_rows(sample_dir, "documents"))
    assert all(1 < value < math.inf for value in perplexity.values())
    labels = read_table_rows(sample_dir, "labels")
    low_quality, high_quality = (
        [perplexity[row["doc_id"]] for row in labels if row["quality"] == quality]
        for quality in (0, 1)
    )
    assert np.median(low_quality) < np.quantile(high_quality, 0.05)
