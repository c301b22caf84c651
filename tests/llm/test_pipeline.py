"""Test each stage of the corpus pipeline, and every job on empty input tables."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    documents,
    build_edge_case_rows,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import collect_dicts, read_table_rows
from voltmart.llm import jobs
from voltmart.sources.storage import materialize


@pytest.fixture(scope="module")
def empty_corpus(sample_dir, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for file_name in (
        "documents.parquet",
        "labels.parquet",
        "embeddings.parquet",
        "pages.parquet",
    ):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{file_name}").empty_table(),
            corpus_dir / file_name,
        )
    return str(corpus_dir)


def word_count(docs: list[dict]) -> int:
    return sum(len(doc["text"].split()) for doc in docs)


def test_each_stage_processes_previous_stage_output(spark, sample_dir, out_dir):
    encoded = collect_dicts(corpus_pipeline.run(spark, sample_dir, out_dir))
    docs = {doc["doc_id"]: doc for doc in read_table_rows(sample_dir, "documents")}
    non_toxic, deduped, mixed = (
        pq.read_table(f"{out_dir}/{name}").to_pylist()
        for name, _ in corpus_pipeline.STAGES[:3]
    )
    assert all(doc == docs[doc["doc_id"]] for doc in non_toxic + deduped + mixed)
    non_toxic_ids, deduped_ids, mixed_ids = (
        Counter(doc["doc_id"] for doc in rows) for rows in (non_toxic, deduped, mixed)
    )
    assert set(mixed_ids) < set(deduped_ids) < set(non_toxic_ids) < set(docs)

    confusion = Counter(
        (label["toxic"], label["doc_id"] in non_toxic_ids)
        for label in read_table_rows(sample_dir, "labels")
    )
    assert (
        confusion[1, False] > 5 * confusion[1, True]
        and confusion[0, True] > 50 * confusion[0, False]
    )
    assert (
        len({doc["text"] for doc in deduped})
        == len(deduped)
        > 0.98 * len({doc["text"] for doc in non_toxic})
    )
    assert max(mixed_ids.values()) == 2 and word_count(mixed) == pytest.approx(
        1.5 * word_count(deduped), rel=0.03
    )

    tokenizer = Tokenizer.from_file(tokenizer_path())
    assert Counter(record["doc_id"] for record in encoded) == mixed_ids
    for record in encoded:
        token_ids = np.frombuffer(record["packed_ids"], "<u4").tolist()
        assert record["lossless"] and len(token_ids) == record["n_tokens"]
        assert tokenizer.decode(token_ids) == docs[record["doc_id"]]["text"]


def test_all_stages_handle_edge_case_rows(spark, empty_corpus):
    docs = input_df = with_conflicting_columns(documents(spark, build_edge_case_rows()))
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, empty_corpus))
    assert {(row.doc_id, row.lossless) for row in docs.collect()} == {
        (doc_id, True) for doc_id in (None, *range(3, 10), 50)
    }


@pytest.mark.parametrize(
    "job",
    [
        jobs.toxicity_scores,
        jobs.pseudo_likelihood_scores,
        jobs.word_piece_counts,
        jobs.nearest_embeddings,
        jobs.best_matching_embeddings,
        jobs.simhash_groups,
        jobs.balanced_shards,
        jobs.source_mix_usage,
        jobs.bpe_round_trip,
        jobs.page_main_texts,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []
