"""Test the CRF against exhaustive enumeration and evaluate the trained model on held-out documents.

The toxic terms in these tests are synthetic.
"""

from itertools import product
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    generate_words,
    build_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import collect_dicts, read_table_rows, collect_sorted_tuples
from voltmart.llm import crf
from voltmart.llm.crf import ChainCrf
from voltmart.llm.jobs import toxicity_scores
from voltmart.llm.tokens import Tokens
from voltmart.llm.toxicity import (
    drop_toxic,
    train_on_documents,
    train_on_spans,
    with_toxicity,
)

# The last term is toxic only as a bigram; neither word is toxic on its own.
TOXIC_TERMS = ["zzgrub", "qqwort", "soggy biscuit"]
NON_TOXIC_TERMS = [*generate_words(300), "soggy field", "dry biscuit"]


def generate_text(rng: Random, num_non_toxic: int, insults: int = 0) -> str:
    terms = rng.choices(
        NON_TOXIC_TERMS, [1] * 300 + [10, 10], k=num_non_toxic
    ) + rng.choices(TOXIC_TERMS, k=insults)
    return " ".join(rng.sample(terms, len(terms)))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [
        (doc_id, generate_text(rng, 50, insults=2 * (doc_id % 6 == 0)))
        for doc_id in range(100, 700)
    ]
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in rows] + [
        (0, 0),
        (1, 1),
        (3, None),
        (None, 1),
        (102, 0),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    return train_on_documents(
        with_conflicting_columns(documents(spark, rows + build_edge_case_rows())),
        labels_df,
    )


@pytest.mark.parametrize("transition", [-2.0, 0.0, 6.0])
def test_marginals_match_exhaustive_enumeration(monkeypatch, transition):
    monkeypatch.setattr(crf, "LANE_LENGTH", 3)
    scores = np.random.default_rng(0).normal(-2, 3, 12)
    has_previous = ~np.isin(np.arange(12), [0, 7, 8])
    tag_sequences = np.array(list(product([0, 1], repeat=12)))
    potentials = np.exp(
        tag_sequences @ scores
        + transition * (tag_sequences[:, :-1] * tag_sequences[:, 1:]) @ has_previous[1:]
    )
    actual = ChainCrf(scores, 0.0, transition).marginals(
        np.arange(12)[None], has_previous
    )
    assert actual == pytest.approx(potentials @ tag_sequences / potentials.sum())


def test_fit_recovers_true_crf_parameters():
    rng = np.random.default_rng(1)
    scores = np.array([-2.0, 0.5, -1.0])
    transition = 1.5
    tag_sequences = np.array(list(product([False, True], repeat=3)))
    potentials = np.exp(
        tag_sequences @ scores
        + transition * (tag_sequences[:, :-1] & tag_sequences[:, 1:]).sum(axis=1)
    )
    tags = rng.choice(tag_sequences, 20_000, p=potentials / potentials.sum()).ravel()
    features = np.tile(np.arange(3), 20_000)
    fitted_crf = ChainCrf.fit(features[None], features > 0, tags, size=3, penalty=0.1)
    assert [
        *fitted_crf.weights + fitted_crf.bias,
        fitted_crf.transition,
    ] == pytest.approx([*scores, transition], abs=0.15)


def test_tokens_are_case_insensitive_and_preserve_offsets_at_any_text_length():
    texts = ["Éa-éA 🚗电动", "", "pad " * 40_000 + "éa"]
    tokens = Tokens.of(texts)
    token_texts = [
        texts[text_index][start:end]
        for text_index, start, end in zip(
            tokens.text_numbers, tokens.starts, tokens.ends
        )
    ]
    assert token_texts == ["Éa", "-", "éA", "🚗", "电", "动", *["pad"] * 40_000, "éa"]
    assert (
        len(set(tokens.hashes)) == 6
        and tokens.hashes[0] == tokens.hashes[2] == tokens.hashes[-1]
    )
    assert tokens.beside(np.arange(len(tokens)), 2, -1)[2:7].tolist() == [
        4,
        5,
        -1,
        -1,
        8,
    ]


def test_classifies_unseen_documents_and_locates_toxic_spans(spark, model):
    rng = Random(1)
    texts = [
        f"🚗 {generate_text(rng, 50, insults=2 * (doc_id % 2))}"
        for doc_id in range(100)
    ]
    texts += [
        generate_text(rng, 60_000),
        f"{generate_text(rng, 60_000)} {generate_text(rng, 20, insults=4).upper()}",
    ]
    for row in with_toxicity(documents(spark, enumerate(texts)), model).collect():
        flagged_text = " ".join(
            row.text[span.start : span.end].lower() for span in row.toxicity.spans
        )
        assert (row.toxicity.score >= 0.3) == row.doc_id % 2
        assert [flagged_text.count(term) for term in TOXIC_TERMS] == [
            row.text.lower().count(term) for term in TOXIC_TERMS
        ]
        assert set(flagged_text.split()) <= set(" ".join(TOXIC_TERMS).split())


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [*build_edge_case_rows(), (50, "you zzgrub, you qqwort")])
    )
    assert all(
        0 <= score <= 1
        for (score,) in collect_sorted_tuples(
            with_toxicity(docs_df, model), "toxicity.score"
        )
    )
    filtered_df = drop_toxic(docs_df, model, 0.3)
    assert filtered_df.dtypes == docs_df.dtypes
    assert [
        tuple(row) for row in filtered_df.select("doc_id", "text").collect()
    ] == build_edge_case_rows()


def test_trains_tagger_from_span_annotations(spark):
    words = generate_words(40)
    rows = [
        (f"{word} zzgrub {word}", [(len(word) + 1, len(word) + 7)]) for word in words
    ]
    rows += [(" ".join(words), None), (None, None)]
    trained_model = train_on_spans(
        spark.createDataFrame(
            rows, "text string, spans array<struct<start:int,end:int>>"
        )
    )
    assert with_toxicity(
        documents(spark, [(1, "what a Zzgrub!")]), trained_model
    ).first().toxicity.spans == [(7, 13)]


def test_model_trained_without_labels_drops_no_rows(spark):
    docs_df = documents(spark, build_edge_case_rows())
    untrained_model = train_on_documents(
        docs_df, spark.createDataFrame([], "doc_id bigint, toxic int")
    )
    assert drop_toxic(docs_df, untrained_model, 0.3).count() == len(
        build_edge_case_rows()
    )


def test_f1_score_on_held_out_sample_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample_dir, "labels")
    }
    scored_rows = collect_dicts(toxicity_scores(spark, sample_dir))
    held_out_rows = [
        row for row in scored_rows if row["held_out"] and row["doc_id"] in labels
    ]
    label_prediction_pairs = [
        (labels[row["doc_id"]], row["predicted"]) for row in held_out_rows
    ]
    assert len(scored_rows) == len(read_table_rows(sample_dir, "documents"))
    assert (
        2 * label_prediction_pairs.count((1, 1)) / sum(map(sum, label_prediction_pairs))
        >= 0.8
    )
