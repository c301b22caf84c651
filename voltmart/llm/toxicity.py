"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on labelled tokens. Forward-backward computes each token's marginal probability of
being toxic. Consecutive high-probability tokens form the toxic spans. The marginals are aggregated into
an evidence value, which logistic calibration maps to the document score. Scoring requires no shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmart.llm.crf import ChainCrf, minimize
from voltmart.llm.token_labels import (
    CHUNK_BYTES,
    PREFIX_LENGTHS,
    SPANS_TYPE,
    extract_labelled_passages,
    extract_term_hashes,
)
from voltmart.llm.tokens import Tokens, combine
from voltmart.llm.workers import as_strings, prepare_workers, encode_utf8, with_text_udf
from voltmart.sources.storage import materialize

# Features are hashed to 2 ** FEATURE_BITS weights, which fixes the model size at 16 MB.
FEATURE_BITS = 22

# Ignore marginals up to this threshold so long, clean texts do not accumulate evidence from length alone.
EVIDENCE_FLOOR = 0.1

_TOXICITY_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "evidence": pa.float64(),
        "n_tokens": pa.int64(),
        "spans": SPANS_TYPE,
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """CRF tagger with ``calibration`` coefficients for the intercept, log evidence and log length."""

    tagger: ChainCrf
    calibration: tuple[float, ...] = (-3.0, 2.5, 0.0)

    def examine(self, texts: pa.BinaryArray) -> pa.StructArray:
        tokens = Tokens.of(as_strings(texts), PREFIX_LENGTHS)
        marginals = self.tagger.marginals(*_build_tagger_features(tokens))
        token_evidence = -np.log1p(-np.minimum(marginals, 0.9999))
        evidence = tokens.sum_per_text(
            np.where(marginals > EVIDENCE_FLOOR, token_evidence, 0)
        )
        scores = _sigmoid(
            (
                _build_calibration_features(evidence, tokens.counts) * self.calibration
            ).sum(axis=1)
        )

        is_toxic = marginals > 0.5
        first_tokens, last_tokens = (
            np.flatnonzero(is_toxic & ~tokens.beside(is_toxic, offset))
            for offset in (-1, 1)
        )
        spans = pa.StructArray.from_arrays(
            [tokens.starts[first_tokens], tokens.ends[last_tokens]], ["start", "end"]
        )
        spans = pa.ListArray.from_arrays(
            np.searchsorted(first_tokens, tokens.borders), spans
        )
        return pa.StructArray.from_arrays(
            [scores, evidence, tokens.counts, spans], _TOXICITY_TYPE.names
        )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add or replace the ``toxicity`` struct column, computed independently from each row's full text.

    The struct contains ``score`` (0 to 1), the underlying ``evidence``, ``n_tokens``, and the toxic
    ``spans`` as zero-based code point offsets with an exclusive ``end``. Null and blank texts get no spans
    and the zero-evidence baseline score.
    """
    prepare_workers(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_udf(
        docs,
        "toxicity",
        text,
        lambda texts: model_bc.value.examine(texts),
        _TOXICITY_TYPE,
        CHUNK_BYTES,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text: str = "text"
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns."""
    packed = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return (
        with_toxicity(packed, model)
        .filter(F.col("toxicity.score") < threshold)
        .select("row.*")
    )


def train_on_spans(
    passages: DataFrame, max_passages: int = 12_000, max_characters: int = 1_000
) -> ToxicityModel:
    """Train the tagger on short ``text`` passages, labelling tokens that start within ``spans`` as toxic.

    Training uses a hash-based sample of up to ``max_passages`` distinct passages of at most ``max_characters``.
    Null ``spans`` are treated as empty. If the sample has no toxic tokens, the model flags nothing as toxic.
    """
    eligible = (
        passages.filter(F.length("text") <= max_characters)
        .select(encode_utf8("text").alias("text"), "spans")
        .distinct()
    )
    sample = (
        eligible.orderBy(F.xxhash64("text", "spans"), "text")
        .limit(max_passages)
        .toArrow()
    )
    tokens = Tokens.of(as_strings(sample["text"].combine_chunks()), PREFIX_LENGTHS)
    tags = np.zeros(len(tokens), bool)
    for start, stop, spans in zip(
        tokens.borders, tokens.borders[1:], sample["spans"].to_pylist()
    ):
        for span in spans or ():
            tags[start:stop] |= (span["start"] <= tokens.starts[start:stop]) & (
                tokens.starts[start:stop] < span["end"]
            )
    return ToxicityModel(
        ChainCrf.fit(
            *_build_tagger_features(tokens), tags, 1 << FEATURE_BITS, penalty=0.5
        )
    )


def train_on_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train and calibrate a model from document-level ``labels`` with a ``toxic`` column (0 or 1).

    Training is limited to the ``max_documents`` labelled ids with the smallest hashes. Null ids and labels
    are ignored. An id with multiple labels is toxic if any label is toxic. If an id has multiple texts,
    the lexicographically greatest is used.
    """
    doc_labels = labels.dropna(subset=[doc_id, "toxic"]).groupBy(doc_id)
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    sample = F.broadcast(
        doc_labels.orderBy(F.xxhash64(doc_id), doc_id).limit(max_documents)
    )
    labelled = (
        docs.select(doc_id, text)
        .join(sample, doc_id)
        .groupBy(doc_id, "toxic")
        .agg(F.max(text).alias("text"))
    )
    labelled = materialize(
        labelled.drop(doc_id).repartition(
            docs.sparkSession.sparkContext.defaultParallelism
        )
    )
    return _calibrate(train_on_spans(extract_labelled_passages(labelled)), labelled)


def _calibrate(model: ToxicityModel, labelled: DataFrame) -> ToxicityModel:
    """Fit a logistic regression on evidence and length, L2-regularized towards the defaults to handle small samples."""
    scored = (
        with_toxicity(labelled, model)
        .select("toxicity.evidence", "toxicity.n_tokens", "toxic")
        .toArrow()
    )
    scored = scored.sort_by([(name, "ascending") for name in scored.column_names])
    evidence, lengths, labels = (column.to_numpy() for column in scored.columns)
    features = _build_calibration_features(evidence, lengths)
    prior_weights = np.array(model.calibration)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        delta = weights - prior_weights
        loss = (np.logaddexp(0, logits) - labels * logits).sum() + delta @ delta / 2
        return loss, (_sigmoid(logits) - labels) @ features + delta

    return replace(
        model, calibration=tuple(minimize(loss_and_gradient, prior_weights).tolist())
    )


def _build_tagger_features(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Build hashed features from each token's terms and the bigram starting at it."""
    terms = extract_term_hashes(tokens)
    features = np.stack(
        [*terms, combine(tokens.beside(terms[-1], 1), tokens.hashes)]
    ) >> (64 - FEATURE_BITS)
    return features.view(np.int64), tokens.beside(np.ones(len(tokens), bool), -1)


def _build_calibration_features(
    evidence: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Build the calibration features. Length is zeroed for texts without evidence, so they all score the same."""
    return np.column_stack(
        [
            np.ones(len(evidence)),
            np.log1p(evidence),
            (evidence > 0) * np.log1p(lengths / 1000),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
