"""Jobs that run each operator on a full table with production settings, plus the corpus pipeline stages.

The data directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.llm.bpe import with_round_trip
from voltmart.llm.exact_search import quantize_vectors, top_inner_products
from voltmart.llm.example_pages import generate_example_pages
from voltmart.llm.graph_search import GraphIndex
from voltmart.llm.main_text import train_block_tree, with_main_text
from voltmart.llm.mixing import mix_sources, round_robin_weights
from voltmart.llm.pseudo_likelihood import score_documents, train_masked_model
from voltmart.llm.sharding import assign_shards
from voltmart.llm.simhash import drop_near_duplicates, near_duplicate_groups
from voltmart.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    train_on_documents,
    with_toxicity,
)
from voltmart.llm.wordpiece import PieceAutomaton, with_token_count
from voltmart.llm.workers import encode_utf8
from voltmart.sources.tables import repartition_if_small, table_path

TOXICITY_THRESHOLD = 0.3
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 2}
MIX_PARAMS = {"weights": round_robin_weights([5, 2, 1]), "budget": 1.5, "max_epochs": 2}
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out 25% from training for evaluation."""
    scored = with_toxicity(
        _read_documents(spark, data_dir), _train_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("toxicity.score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out(),
        "toxicity.score",
        predicted.alias("predicted"),
        "toxicity.spans",
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document perplexity with a masked model of the corpus: high for gibberish, low for repetitive text."""
    docs = _read_documents(spark, data_dir)
    return score_documents(docs, train_masked_model(docs))


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count greedy WordPiece tokens per document using a tokenizer's vocabulary, to budget a training run."""
    automaton = PieceAutomaton.from_byte_level(tokenizer_path)
    return with_token_count(_read_documents(spark, data_dir), automaton).select(
        "doc_id", "n_tokens"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 10 nearest neighbors of each id divisible by 100, excluding itself."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    return GraphIndex.build(embeddings).nearest(
        embeddings.filter("vec_id % 100 = 0"), k=10
    )


def best_matching_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to steps of 1/256 and find the exact top 5 inner products for each id divisible by 50."""
    embeddings = quantize_vectors(_read_table(spark, data_dir, "embeddings"), scale=256)
    return top_inner_products(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir), **SIMHASH_PARAMS)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size. Identical texts share a shard; null counts as empty."""
    text = encode_utf8("text")
    docs = _read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    return assign_shards(docs, NUM_SHARDS, F.col("digest"), F.col("size")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, capped at two epochs per source."""
    return mix_sources(
        _read_table(spark, data_dir, "documents"), **MIX_PARAMS, columns=["doc_id"]
    ).usage()


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded text."""
    return with_round_trip(_read_documents(spark, data_dir), tokenizer_path).selectExpr(
        "doc_id",
        "length(round_trip.packed_ids) div 4 AS n_tokens",
        "sha2(round_trip.packed_ids, 256) AS ids_sha256",
        "sha2(round_trip.decoded, 256) AS decoded_sha256",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and other boilerplate."""
    pages = repartition_if_small(_read_table(spark, data_dir, "pages"), "page_id")
    extracted = with_main_text(pages, train_block_tree(generate_example_pages(spark)))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``data_dir``."""
    return drop_toxic(docs, _train_toxicity_model(spark, data_dir), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group."""
    return drop_near_duplicates(docs, **SIMHASH_PARAMS)


def mix_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the target source weights."""
    return mix_sources(docs, **MIX_PARAMS).documents()


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode documents as training records with packed token ids and a flag for lossless decoding."""
    return with_round_trip(docs).selectExpr(
        "doc_id",
        "source",
        "length(round_trip.packed_ids) div 4 AS n_tokens",
        "round_trip.packed_ids",
        "round_trip.decoded = coalesce(text, '') AS lossless",
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        _read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def _train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return train_on_documents(
        _read_table(spark, data_dir, "documents"),
        _read_table(spark, data_dir, "labels").filter(~_is_held_out()),
    )
