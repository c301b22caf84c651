"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints.

Fingerprints are deduplicated before the search, so any number of exact duplicates has the same
search cost as a single document.
"""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from voltmart.llm.hamming_join import SUBTRIE_KEYS, find_hamming_pairs
from voltmart.llm.workers import with_text_udf
from voltmart.operators.components import connected_components
from voltmart.operators.skew import lookup_join
from voltmart.sources.storage import materialize

HASH_SEED = 42

# Long texts are shingled in 256 KiB chunks, each extended to the next word boundary.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def with_fingerprint(
    docs: DataFrame, shingle_words: int = 3, text: str = "text"
) -> DataFrame:
    """Add or replace ``fingerprint``, a bigint SimHash of the bits set in more than half of the shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Each shingle is joined with spaces,
    hashed with XXH64 and weighted by its frequency. A text with fewer than ``shingle_words`` words forms
    a single shingle. Null and blank texts get fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return with_text_udf(docs, "fingerprint", text, compute_fingerprints, pa.int64())


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.frombuffer(
            b"".join(map(xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8
        )
        bit_counts += np.unpackbits(hashes).reshape(-1, 64).sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes) // 8
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), signed=True)


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    words, word_count = [], 0
    for chunk in _CHUNK_PATTERN.finditer(text):
        new_words = chunk[0].lower().split()
        word_count += len(new_words)
        words = words[max(0, len(words) - shingle_words + 1) :] + new_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if 0 < word_count < shingle_words:
        yield iter([b" ".join(words)])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
    subtrie_keys: int = SUBTRIE_KEYS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's minimum id) for each input row.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``.
    Null and blank texts are matched like any other, and duplicate rows are preserved. A row with a null id
    can still connect other rows; ``component_id`` is null only if every id in the group is null.
    """
    inputs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    fingerprinted = with_fingerprint(inputs, shingle_words).drop("text")
    members = materialize(
        fingerprinted.withColumn("row_key", F.monotonically_increasing_id())
    )
    fingerprints = materialize(
        members.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )

    components = connected_components(
        find_hamming_pairs(fingerprints, max_distance, subtrie_keys)
    )
    matched = components.withColumnRenamed("node", "fingerprint")
    component_ids = (
        matched.join(fingerprints, "fingerprint")
        .groupBy("component")
        .agg(F.min("first_id").alias("component_id"))
    )
    groups = fingerprints.join(
        lookup_join(matched, component_ids, ["component"], "fingerprint"),
        "fingerprint",
        "left",
    )
    groups = materialize(
        groups.select(
            "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
        )
    )
    return lookup_join(members, groups, ["fingerprint"], "row_key").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last. Rows with the same id but different text
    are separate documents. Texts are shuffled only once, after map-side deduplication.
    """
    digest = F.unhex(F.sha2(F.col(text).cast("string"), 256))
    composite_id = F.struct(
        F.col(doc_id).isNull().alias("no_id"),
        F.col(doc_id).alias("id"),
        digest.alias("digest"),
    )
    keyed = docs.select(
        composite_id.alias("doc_id"),
        F.col(text).alias("text"),
        F.struct("*").alias("row"),
    )
    representatives = near_duplicate_groups(keyed, shingle_words, max_distance).filter(
        "doc_id = component_id"
    )
    # Join on JSON: materialized and computed structs differ in nullability, which would force a second shuffle.
    join_key = F.to_json("doc_id").alias("key")
    deduplicated = keyed.select(join_key, "row").dropDuplicates(["key"])
    return deduplicated.join(representatives.select(join_key).distinct(), "key").select(
        "row.*"
    )
