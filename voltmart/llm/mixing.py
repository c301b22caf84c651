"""Mix sources to target weights by sampling token blocks, using only DataFrame operations.

1. Concatenate each source's documents in pseudorandom order and split them into fixed-size blocks.
2. Sample the number of slots per source in each output shard from a multinomial distribution.
3. Map each source's n-th slot to a block with a pseudorandom permutation that changes every epoch.
4. Join the slots to the blocks by index.

Tokens are words delimited by ASCII whitespace. Steps 1 to 4 shuffle only counts and offsets, never text.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmart.llm.ordering import (
    assign_buckets,
    materialize_packed_rows,
    unpack_rows,
    with_exclusive_running_sum,
)
from voltmart.operators.projection import with_pushdown_barrier
from voltmart.settings import partition_count
from voltmart.sources.storage import materialize, materialize_with_counts

TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"

# Swap-or-not rounds per permutation. Each round moves an index with probability 0.5.
SHUFFLE_ROUNDS = 24

# Split the multinomial's sampling range into this many buckets, so that the source lookup becomes an equi-join.
SAMPLING_BUCKETS = 4096

SHARDS_PER_BUCKET = 4096

# Maps a source's name and zero-based rank (code point order, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]


def weights_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    def get_weight(source: Column, _rank: Column) -> Column:
        cases = (
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return F.coalesce(*cases, F.lit(float(default_weight)))

    return get_weight


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that cycles through ``weights`` in source rank order."""
    return lambda _source, rank: F.get(
        F.lit([float(weight) for weight in weights]), rank % len(weights)
    )


@dataclass(frozen=True)
class Mix:
    """A sampled mix of sources.

    ``sources`` has one row per source, with its ``weight`` and its ``source_size`` and ``target`` in tokens.
    ``spans`` has one row per document span in an output block: the block's ``shard`` and ``slot``,
    the span's ``position`` in the block, and the document's ``row_key``, ``first_token`` and ``n_tokens``.
    """

    sources: DataFrame
    spans: DataFrame
    _stored: DataFrame
    _text: str

    def usage(self) -> DataFrame:
        """Return every input row with its ``size``, ``source_size``, source ``target`` and sampled tokens (``taken``)."""
        token_counts = self.spans.groupBy("row_key").agg(
            F.sum("n_tokens").alias("taken")
        )
        joined = self._stored.join(self.sources, "source_key").join(
            token_counts, "row_key", "left"
        )
        return unpack_rows(
            joined.fillna({"taken": 0}), "size", "source_size", "target", "taken"
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole documents, emitting an input row each time its middle token is sampled."""
        midpoint_offset = F.expr("size div 2 - first_token")
        midpoint_spans = self.spans.filter(
            (midpoint_offset >= 0) & (midpoint_offset < F.col("n_tokens"))
        )
        return self._stored.join(midpoint_spans.select("row_key"), "row_key").select(
            "row.*"
        )

    def blocks(self) -> DataFrame:
        """Return the mix as training blocks: ``shard``, ``slot`` (consecutive from 0), ``source`` and ``tokens``."""
        spans_by_doc = self.spans.groupBy("row_key").agg(
            F.collect_list(
                F.struct("shard", "slot", "position", "first_token", "n_tokens")
            ).alias("spans")
        )
        words = F.regexp_extract_all(
            F.col("row")[self._text], F.lit(TOKEN_PATTERN), 0
        ).alias("words")
        tokenized = with_pushdown_barrier(
            self._stored.join(spans_by_doc, "row_key").select(
                "source_key.source", "spans", words
            )
        )
        slice_expr = (
            "slice(words, int(span.first_token) + 1, int(span.n_tokens)) AS tokens"
        )
        explode_spans_expr = f"inline(transform(spans, span -> struct(span.shard, span.slot, span.position, {slice_expr})))"
        span_tokens = tokenized.selectExpr("source", explode_spans_expr)
        sorted_spans = F.sort_array(F.collect_list(F.struct("position", "tokens")))
        return span_tokens.groupBy("shard", "slot", "source").agg(
            F.flatten(sorted_spans["tokens"]).alias("tokens")
        )


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_tokens: int = 512,
    shard_blocks: int = 2048,
    seed: int = 0,
    columns: Sequence[str] | None = None,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> Mix:
    """Sample ``budget`` times the corpus token count, allocated across sources by ``weights``.

    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed by weight.
    Each source meets its target to the nearest token: excess slots are left unused, and any deficit after
    the last shard is spread across the shards. Shards therefore hold about ``shard_blocks`` blocks, and
    the last few hold fewer. A block repeats only after all of its source's blocks have been used. A
    source's last block and last sample may be partial.

    Null is treated as a separate source. Null and blank texts have size 0 and are never sampled. Every row
    is a document, including duplicates and rows with no id. The result depends on the rows and the seed, not
    on row order, except for exact duplicate rows. ``columns`` selects the columns to retain (default: all).
    """
    if min(max_epochs, block_tokens, shard_blocks) < 1 or budget < 0:
        raise ValueError(
            "max_epochs, block_tokens and shard_blocks must be positive, and budget not negative."
        )
    packed_rows = materialize_packed_rows(
        docs,
        lot=F.xxhash64(F.lit(seed), doc_id, text),
        row=F.struct(*columns or "*"),
        source_key=F.struct(
            F.col(source).isNull().alias("unnamed"), F.col(source).alias("source")
        ),
        size=F.coalesce(F.regexp_count(text, F.lit(TOKEN_PATTERN)), F.lit(0)).cast(
            "bigint"
        ),
    )
    targets = _compute_token_targets(packed_rows, weights, budget, max_epochs)
    sources, totals = materialize_with_counts(
        _with_quotas(targets, block_tokens), slots=F.sum("quota")
    )
    counts = _sample_source_counts(sources, totals["slots"], shard_blocks, seed)
    # Materialize, or Spark would estimate the samples to be as small as the counts they are exploded from.
    samples = materialize(_sample_blocks(counts, sources, block_tokens, seed))

    spans = samples.join(
        _pack_documents(packed_rows, sources, block_tokens), ["source_no", "block_no"]
    )
    spans = spans.withColumn(
        "n_tokens", F.expr("least(n_tokens, drawn_tokens - position)")
    ).filter("n_tokens > 0")
    spans = spans.select(
        "shard", "slot", "position", "row_key", "size", "first_token", "n_tokens"
    )
    source_summary = sources.select(
        "source_key", "source_key.source", "source_size", "weight", "target"
    )
    return Mix(source_summary, spans, packed_rows, text)


def _compute_token_targets(
    packed_rows: DataFrame, weights: WeightFunction, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's token target by water-filling. The windows process only one row per source.

    Sources are sorted by how soon they reach their cap. Each row computes the tokens per unit of weight
    assuming only the preceding sources are capped. This level increases up to the first uncapped source.
    """
    sources = packed_rows.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn(
        "source_no", F.row_number().over(Window.orderBy("source_key")) - 1
    )
    weight = F.greatest(
        weights(F.col("source_key.source"), F.col("source_no")).cast("double"),
        F.lit(0.0),
    )
    sources = sources.withColumns(
        {"weight": weight, "cap": F.col("source_size") * max_epochs}
    )

    saturation_window = Window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "source_no"
    )
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(col_name: str) -> Column:
        return F.sum(col_name).over(saturation_window) - F.col(col_name)

    remaining_tokens = F.sum("source_size").over(full_window) * float(
        budget
    ) - sum_preceding("cap")
    remaining_weight = F.sum("weight").over(full_window) - sum_preceding("weight")
    sources = sources.withColumn(
        "level",
        F.when(F.col("weight") > 0, F.try_divide(remaining_tokens, remaining_weight)),
    )
    level = F.coalesce(F.max("level").over(full_window), F.lit(0.0))
    return sources.withColumn("target", F.least("cap", F.col("weight") * level)).drop(
        "cap", "level"
    )


def _with_quotas(targets: DataFrame, block_tokens: int) -> DataFrame:
    """Add the block ``quota`` that meets each target, and ``first_ticket``, the start of a sampling range that long."""

    def build_block_count_expr(tokens_expr: str) -> str:
        return f"(({tokens_expr} + {block_tokens - 1}) div {block_tokens})"

    quota_expr = f"wanted div source_size * {build_block_count_expr('source_size')} + {build_block_count_expr('wanted % source_size')}"
    sources = targets.withColumn("wanted", F.round("target").cast("bigint"))
    sources = sources.withColumn("quota", F.expr(f"if(wanted > 0, {quota_expr}, 0)"))
    return sources.withColumn(
        "first_ticket",
        F.sum("quota").over(Window.orderBy("source_no")) - F.col("quota"),
    )


def _sample_source_counts(
    sources: DataFrame, num_slots: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Sample a multinomial ``count`` per source and shard by hashing each slot into a source's sampling range."""
    spark = sources.sparkSession
    range_size = max(num_slots, 1)
    num_shards = max(-(-num_slots // shard_blocks), 1)
    bucket_width = -(-range_size // SAMPLING_BUCKETS)
    samples = spark.range(
        0, num_slots, 1, min(num_shards, partition_count(spark))
    ).select(
        F.expr(f"id div {shard_blocks}").alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(range_size)).alias("ticket"),
    )
    active_sources = sources.filter("quota > 0").select(
        "source_no", "first_ticket", "quota"
    )
    buckets_expr = f"explode(sequence(first_ticket div {bucket_width}, (first_ticket + quota - 1) div {bucket_width}))"
    assignments = samples.withColumn("cell", F.expr(f"ticket div {bucket_width}"))
    assignments = assignments.join(
        active_sources.withColumn("cell", F.expr(buckets_expr)), "cell"
    )
    assignments = assignments.filter(
        "ticket >= first_ticket AND ticket < first_ticket + quota"
    )
    counts = materialize(assignments.groupBy("source_no", "shard").count())

    source_totals = counts.groupBy("source_no").agg(F.sum("count").alias("granted"))
    deficits = active_sources.join(source_totals, "source_no", "left").selectExpr(
        "source_no", "quota - coalesce(granted, 0) AS owed"
    )
    extra_slots = deficits.filter("owed > 0").selectExpr(
        "source_no", "explode(sequence(1, owed)) AS extra"
    )
    extra_slots = extra_slots.selectExpr(
        "source_no",
        f"pmod(xxhash64({seed}, source_no, extra), {num_shards}) AS shard",
        "1L AS count",
    )
    return materialize(
        counts.unionByName(extra_slots)
        .groupBy("source_no", "shard")
        .agg(F.sum("count").alias("count"))
    )


def _sample_blocks(
    counts: DataFrame, sources: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Return one row per ``shard`` and ``slot``, with the source's ``block_no`` and its ``drawn_tokens`` count."""
    bucketed_counts = counts.withColumn(
        "lane", F.expr(f"shard div {SHARDS_PER_BUCKET}")
    )
    sample_ranges = with_exclusive_running_sum(
        bucketed_counts, "source_no", ["shard"], F.col("count"), "first_draw"
    )
    sample_ranges = sample_ranges.join(
        sources.select("source_no", "source_size", "wanted", "quota"), "source_no"
    )
    sample_ranges = sample_ranges.filter("first_draw < quota").repartition(
        partition_count(counts.sparkSession), "shard"
    )
    samples = sample_ranges.withColumn(
        "draw",
        F.expr("explode(sequence(first_draw, least(first_draw + count, quota) - 1))"),
    )

    blocks_per_epoch = f"((source_size + {block_tokens - 1}) div {block_tokens})"
    samples = samples.selectExpr(
        "*",
        f"draw div {blocks_per_epoch} AS epoch",
        f"draw % {blocks_per_epoch} AS turn",
        f"source_size div {block_tokens} AS full_blocks",
    )
    # A source's partial block comes last in every epoch, so a sample's token offset can be derived from its index.
    permuted_index = permute(
        F.col("turn"),
        F.col("full_blocks"),
        F.xxhash64(F.lit(seed), "source_no", "epoch"),
    )
    slot_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "source_no", "draw"), "source_no", "draw"
    )
    return samples.select(
        "shard",
        (F.row_number().over(slot_window) - 1).alias("slot"),
        "source_no",
        F.when(F.col("turn") < F.col("full_blocks"), permuted_index)
        .otherwise(F.col("turn"))
        .alias("block_no"),
        F.expr(
            f"least({block_tokens}, wanted - epoch * source_size - turn * {block_tokens})"
        ).alias("drawn_tokens"),
    )


def permute(index: Column, size: Column, key: Column) -> Column:
    """Apply a keyed pseudorandom permutation of the bigints in ``[0, size)``, computed independently per index.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which works for any size.
    """

    def swap_or_not(current: Column, round_no: Column) -> Column:
        partner = F.pmod(F.shiftright(F.xxhash64(key, round_no), 1) - current, size)
        return F.when(
            F.xxhash64(key, round_no, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index, swap_or_not)


def _pack_documents(
    packed_rows: DataFrame, sources: DataFrame, block_tokens: int
) -> DataFrame:
    """Pack documents into blocks, returning spans of ``n_tokens`` from ``first_token`` at block offset ``position``."""
    docs = assign_buckets(packed_rows.filter("size > 0")).join(
        sources.select("source_key", "source_no"), "source_key"
    )
    docs = materialize(docs.drop("source_key"))
    doc_offsets = with_exclusive_running_sum(
        docs, "source_no", ["lot", "size", "row_key"], F.col("size"), "start"
    )
    blocks_expr = f"explode(sequence(start div {block_tokens}, (start + size - 1) div {block_tokens}))"
    spans = doc_offsets.withColumn("block_no", F.expr(blocks_expr)).withColumn(
        "lead", F.expr(f"start - block_no * {block_tokens}")
    )
    return spans.selectExpr(
        "source_no",
        "block_no",
        "row_key",
        "size",
        "greatest(lead, 0) AS position",
        "greatest(-lead, 0) AS first_token",
        f"least(lead + size, {block_tokens}) - greatest(lead, 0) AS n_tokens",
    )
