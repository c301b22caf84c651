"""Derive weak token-level labels from document-level labels, for corpora without span annotations.

A term is a unigram, a word prefix or a bigram. Spark counts terms in the labelled documents and
selects those that are much more frequent in toxic ones. Tokens matching a selected term are labelled
toxic in toxic documents and clean in clean documents. The latter serve as negative examples, so the
tagger also learns benign usage.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from voltmart.llm.tokens import Tokens, combine
from voltmart.llm.workers import as_strings, iter_chunks, prepare_workers, encode_utf8
from voltmart.sources.storage import materialize

PREFIX_LENGTHS = (4, 5, 6)
CHUNK_BYTES = 1 << 19

# Term selection thresholds: independent occurrences in toxic text, and toxic-to-clean frequency ratio.
MIN_OCCURRENCES = 3
MIN_LIFT = 10.0

# Maximum number of occurrences of a term counted per toxic document.
MAX_OCCURRENCES_PER_DOCUMENT = 4

# Number of context tokens on each side of a passage's centre token.
PASSAGE_RADIUS = 4

SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_PASSAGE_SCHEMA = pa.schema({"text": pa.string(), "spans": SPANS_TYPE})

# Sentinel term that matches every token, so totals are computed in the same pass as the term counts.
_ANY = 0


def extract_term_hashes(tokens: Tokens) -> list[np.ndarray]:
    """Return the hashes of each token, its prefixes and the bigram ending at it, in that order."""
    prefixes = map(combine, tokens.prefix_hashes, PREFIX_LENGTHS)
    return [
        tokens.hashes,
        *prefixes,
        combine(tokens.beside(tokens.hashes, -1), tokens.hashes),
    ]


def extract_labelled_passages(
    labelled: DataFrame, max_terms: int = 500_000
) -> DataFrame:
    """Extract short passages (``text``, toxic ``spans``) from documents with ``text`` and boolean ``toxic``.

    Emits one passage around each occurrence of a discriminative term, and one from the middle of each clean
    document. Only the ``max_terms`` most frequent terms in the toxic documents are considered.
    """
    spark = labelled.sparkSession
    prepare_workers(spark)
    labelled = labelled.where("toxic IS NOT NULL").select(
        encode_utf8("text").alias("text"), "toxic"
    )
    lexicon_bc = spark.sparkContext.broadcast(
        _select_discriminative_terms(labelled, max_terms)
    )

    def generate_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for is_toxic, texts, tokens in _tokenize_by_label(batches):
            yield pa.RecordBatch.from_pylist(
                list(_extract_passages(texts, tokens, is_toxic, lexicon_bc.value)),
                _PASSAGE_SCHEMA,
            )

    return labelled.mapInArrow(generate_passages, from_arrow_schema(_PASSAGE_SCHEMA))


def _tokenize_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bool, list[str], Tokens]]:
    for batch in batches:
        labels = batch["toxic"].to_numpy(zero_copy_only=False)
        for is_toxic in np.unique(labels).tolist():
            for texts in map(
                as_strings,
                iter_chunks(batch["text"].filter(labels == is_toxic), CHUNK_BYTES),
            ):
                yield is_toxic, texts, Tokens.of(texts, PREFIX_LENGTHS)


def _select_discriminative_terms(labelled: DataFrame, max_terms: int) -> pd.Index:
    """Select high-lift terms that pass a log-likelihood ratio test corrected for multiple comparisons."""
    toxic_counts = _count_toxic_occurrences(labelled.where("toxic"), max_terms)
    clean_counts = _count_clean_occurrences(
        labelled.where("NOT toxic"), toxic_counts.index
    )
    prior = (toxic_counts.get(_ANY, 0) + 1) / (
        toxic_counts.get(_ANY, 0) + clean_counts.get(_ANY, 0) + 2
    )
    totals = toxic_counts + clean_counts
    llr = toxic_counts * np.log(toxic_counts / totals / prior) + clean_counts * np.log(
        clean_counts.clip(lower=1) / totals / (1 - prior)
    )
    lift = toxic_counts / (clean_counts + 0.5) * (1 - prior) / prior
    return toxic_counts.index[
        (lift >= MIN_LIFT) & (llr >= math.log1p(len(toxic_counts)))
    ]


def _count_toxic_occurrences(toxic_docs: DataFrame, max_terms: int) -> pd.Series:
    """Estimate each term's independent occurrences: those in distinct contexts, capped per document.

    Raw counts would flag every word of a toxic text that has many near-duplicates. Distinct contexts
    are estimated by linear counting, using a bitmap that can be merged across tasks.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, tokens in _tokenize_by_label(batches):
            yield pa.record_batch(
                {"term": [_ANY], "uses": [len(tokens)], "contexts": [-1]}
            )
            terms = extract_term_hashes(tokens)
            right = tokens.beside(tokens.hashes, 1)
            for term in terms:
                left = tokens.beside(tokens.hashes, -2 if term is terms[-1] else -1)
                order = np.argsort(term, kind="stable")
                term = term[order]
                text_indices = tokens.text_numbers[order]
                context = combine(left, right)[order] >> 58
                weights = np.ones(len(term), np.int64)
                cap = MAX_OCCURRENCES_PER_DOCUMENT
                weights[cap:] = (term[cap:] != term[:-cap]) | (
                    text_indices[cap:] != text_indices[:-cap]
                )
                run_starts = np.flatnonzero(np.diff(term, prepend=~term[:1]))
                bitmaps = np.bitwise_or.reduceat(np.uint64(1) << context, run_starts)
                columns = (
                    term[run_starts].view(np.int64),
                    np.add.reduceat(weights, run_starts),
                    bitmaps.view(np.int64),
                )
                yield pa.record_batch(list(columns), ["term", "uses", "contexts"])

    counts = toxic_docs.mapInArrow(
        count_terms, "term bigint, uses bigint, contexts bigint"
    )
    occurrences = F.expr(
        "least(double(sum(uses)), round(-64 * ln(1 - bit_count(bit_or(contexts)) / 64)))"
    )
    frequent_terms = (
        counts.groupBy("term")
        .agg(occurrences.alias("uses"))
        .where(F.col("uses") >= MIN_OCCURRENCES)
    )
    top_terms = (
        materialize(frequent_terms)
        .orderBy(F.desc("uses"), "term")
        .limit(max_terms + 1)
        .toArrow()
    )
    return pd.Series(
        top_terms["uses"].to_numpy(), top_terms["term"].to_numpy().view(np.uint64)
    )


def _count_clean_occurrences(clean_docs: DataFrame, terms: pd.Index) -> pd.Series:
    terms_bc = clean_docs.sparkSession.sparkContext.broadcast(terms)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms_bc.value) + 1, np.int64)
        for _, _, tokens in _tokenize_by_label(batches):
            for term in (
                *extract_term_hashes(tokens),
                np.full(len(tokens), _ANY, np.uint64),
            ):
                np.add.at(counts, terms_bc.value.get_indexer(term), 1)
        matched_indices = np.flatnonzero(counts[:-1])
        yield pa.record_batch(
            {"place": matched_indices, "uses": counts[matched_indices]}
        )

    totals = (
        clean_docs.mapInArrow(count_terms, "place bigint, uses bigint")
        .groupBy("place")
        .agg(F.sum("uses"))
        .toArrow()
    )
    return pd.Series(
        np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(terms)), terms
    )


def _extract_passages(
    texts: list[str], tokens: Tokens, is_toxic: bool, lexicon: pd.Index
) -> Iterator[dict]:
    *unigram_matches, is_bigram_end = (
        lexicon.get_indexer(term) >= 0 for term in extract_term_hashes(tokens)
    )
    is_match = np.any(unigram_matches, axis=0)
    # Count a bigram only if neither of its tokens matches on its own.
    is_bigram_end &= ~is_match & ~tokens.beside(is_match, -1)
    is_match |= is_bigram_end | tokens.beside(is_bigram_end, 1)

    centres = np.flatnonzero(is_match)
    if not is_toxic:
        centres = np.append(
            centres, (tokens.borders[:-1] + tokens.counts // 2)[tokens.counts > 0]
        )
    for centre, text_index in zip(centres, tokens.text_numbers[centres]):
        start = max(centre - PASSAGE_RADIUS, tokens.borders[text_index])
        stop = min(centre + PASSAGE_RADIUS + 1, tokens.borders[text_index + 1])
        offset = tokens.starts[start]
        toxic_indices = start + np.flatnonzero(is_match[start:stop]) if is_toxic else ()
        spans = [
            {"start": tokens.starts[i] - offset, "end": tokens.ends[i] - offset}
            for i in toxic_indices
        ]
        yield {
            "text": texts[text_index][offset : tokens.ends[stop - 1]],
            "spans": spans,
        }
