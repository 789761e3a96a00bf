"""Build a training mix by sampling each source's tokens in proportion to its weight.

Each source's documents are concatenated and split into *blocks* with a fixed number of tokens (here, words). The
output is a sequence of *shards* made up of *slots*. A multinomial sample sets each source's slot count per shard.
A source's n-th slot gets the n-th block of a pseudorandom permutation that changes every *epoch*, so blocks are
sampled without replacement within an epoch. Slots are then joined to blocks on the source and block index.

The schedule depends only on the seed and the sizes, so any task can compute any part of it deterministically.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.llm.arrays import GOLDEN_GAMMA, concat_ranges, mix64
from daymark.llm.documents import WORD, bind, deduplicate_by_id, null_to_empty
from daymark.llm.ordering import with_weighted_position
from daymark.runtime import get_shuffle_partitions
from daymark.storage.scratch import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]

# The plan has one row per source and is broadcast to every task.
_MAX_SOURCES = 100_000
# Each group of shards is sampled by a single task and contains every source's exact share.
_SHARDS_PER_GROUP = 16
_FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class Mix:
    """The sampling plan for a training mix.

    ``sources`` has ``source_no``, ``source``, ``source_size`` and ``target``. ``layout`` has each document's
    ``doc_id``, ``source_no``, ``size`` and the ``position`` of its first token in its source. ``slots`` has ``shard``,
    ``slot``, ``source_no``, ``epoch``, ``block`` and the number of ``tokens`` used from that block.
    """

    sources: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_tokens: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        weights: Weights,
        token_fraction: float = 1.0,
        max_epochs: int = 3,
        block_tokens: int = 2048,
        shard_slots: int = 1024,
        seed: int = 0,
    ) -> Mix:
        """Plan a mix of ``token_fraction`` times the corpus's tokens, meeting each source's token target exactly.

        ``weights`` is a mapping from source to weight (default 0) or a function of the sources in code point order.
        Null counts as a separate source and sorts last. Null or empty texts have no tokens and are never sampled.
        Missing and duplicate ids are handled as in ``deduplicate_by_id``, and other columns are ignored. Long texts
        span multiple blocks, and empty input produces an empty mix.
        """
        spark = docs.sparkSession
        token_count = F.regexp_count(null_to_empty("text"), F.lit(WORD)).cast("bigint")
        doc_sizes = deduplicate_by_id(docs, "text", "source").select(
            "doc_id", "source", token_count.alias("size")
        )
        doc_sizes = materialize(doc_sizes, "sizes")
        names, sizes = _source_sizes(doc_sizes)
        source_weights = (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        )
        targets = capped_targets(
            sizes, source_weights, Fraction(token_fraction) * sum(sizes), max_epochs
        )
        plan = pa.table(
            {
                "source_no": pa.array(range(len(names)), pa.int32()),
                "source": pa.array(names, pa.string()),
                "source_size": pa.array(sizes, pa.int64()),
                "source_start": np.cumsum([0, *sizes])[:-1],
                "target": pa.array(map(float, targets), pa.float64()),
            }
        )
        sources = spark.createDataFrame(plan)

        joined = doc_sizes.join(
            F.broadcast(sources), doc_sizes["source"].eqNullSafe(sources["source"])
        )
        joined = joined.select("doc_id", "source_no", "size", "source_start")
        positioned = with_weighted_position(
            joined, "size", "source_no", F.xxhash64("doc_id", F.lit(seed)), "doc_id"
        )
        layout = positioned.withColumn(
            "position", F.col("position") - F.col("source_start")
        ).drop("source_start")

        quotas = np.array([round(target) for target in targets], np.int64)
        schedule = _Schedule(
            np.array(sizes, np.int64), quotas, block_tokens, shard_slots, seed
        )
        shard_groups = spark.range(
            schedule.stretches,
            numPartitions=max(
                min(schedule.stretches, get_shuffle_partitions(spark)), 1
            ),
        )
        slots = shard_groups.mapInArrow(
            schedule.draw,
            "shard bigint, slot bigint, source_no int, epoch bigint, block bigint, tokens bigint",
        )
        materialized = materialize(layout, "layout"), materialize(slots, "slots")
        return cls(sources.drop("source_start"), *materialized, block_tokens)

    def spans(self) -> DataFrame:
        """Return each slot's token spans: ``shard``, ``slot``, ``epoch``, ``doc_id``, ``start`` and ``end``.

        ``offset`` is the span's position within the slot.
        """
        first, last = (
            self._block_of(pos)
            for pos in (F.col("position"), F.col("position") + F.col("size") - 1)
        )
        doc_blocks = self.layout.filter(F.col("size") > 0).withColumn(
            "block", F.explode(F.sequence(first, last))
        )
        block_start = F.col("block") * self.block_tokens - F.col("position")
        start = F.greatest(block_start, F.lit(0))
        end = F.least(block_start + F.col("tokens"), "size")
        # Force a sort-merge join: slots grow with the mix but compress so well that Spark would broadcast them.
        return (
            doc_blocks.join(self.slots.hint("merge"), ["source_no", "block"])
            .withColumns({"start": start, "end": end, "offset": start - block_start})
            .filter(F.col("start") < F.col("end"))
            .select("shard", "slot", "epoch", "doc_id", "start", "end", "offset")
        )

    def usage(self) -> DataFrame:
        """Return the tokens ``taken`` per ``doc_id``, with its ``size``, ``source_size``, ``target`` and ``source``."""
        token_counts = (
            self.spans()
            .groupBy("doc_id")
            .agg(F.sum(F.col("end") - F.col("start")).alias("taken"))
        )
        return (
            self.layout.join(token_counts, "doc_id", "left")
            .join(F.broadcast(self.sources), "source_no")
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                F.coalesce("taken", F.lit(0)).alias("taken"),
                "source",
            )
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the mix as packed sequences: ``shard``, ``slot`` and a ``tokens`` array.

        Only a source's last block and the last slot it fills can be shorter than ``block_tokens``.
        """
        doc_spans = (
            self.spans()
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("*")).alias("spans"))
        )

        def add_tokens(tokens: Column) -> Column:
            return F.transform(
                "spans",
                lambda span: span.withField("tokens", _slice_tokens(tokens, span)),
            )

        chunks = (
            deduplicate_by_id(docs, "text")
            .join(doc_spans, "doc_id")
            .select(F.inline(bind(_tokens(), add_tokens)))
        )
        sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "tokens")))
        return chunks.groupBy("shard", "slot").agg(
            F.flatten(sorted_chunks["tokens"]).alias("tokens")
        )

    def documents(self, docs: DataFrame, *columns: str) -> DataFrame:
        """Return ``doc_id``, ``text`` and any extra ``columns``, with one row per sampled document and epoch.

        Fully sampled texts are unchanged. Otherwise the text is the sampled tokens joined by single spaces.
        """
        by_epoch = (
            self.spans()
            .groupBy("doc_id", "epoch")
            .agg(
                F.sum(F.col("end") - F.col("start")).alias("taken"),
                F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            )
        )
        sample = F.struct((F.col("taken") == F.col("size")).alias("is_whole"), "spans")
        samples = (
            by_epoch.join(self.layout, "doc_id")
            .groupBy("doc_id")
            .agg(F.collect_list(sample).alias("uses"))
        )

        def build_excerpt(tokens: Column) -> Column:
            return F.array_join(
                F.flatten(
                    F.transform("use.spans", lambda span: _slice_tokens(tokens, span))
                ),
                " ",
            )

        rows = deduplicate_by_id(docs, "text", *columns).select(
            "doc_id", "text", F.struct("doc_id", *columns).alias("row")
        )
        text = F.when(F.col("use.is_whole"), F.col("text")).otherwise(
            bind(_tokens(), build_excerpt)
        )
        exploded = rows.join(samples, "doc_id").withColumn("use", F.explode("uses"))
        return exploded.select(
            "doc_id",
            text.alias("text"),
            *(F.col("row")[name].alias(name) for name in columns),
        )

    def _block_of(self, position: Column) -> Column:
        return F.call_function("div", position, F.lit(self.block_tokens))


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: Fraction, max_epochs: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, cap each source at ``max_epochs`` times its size and redistribute the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights cannot be negative")
    exact_weights = {i: Fraction(weight) for i, weight in enumerate(weights) if weight}
    targets = [Fraction(0)] * len(sizes)
    remaining_weight = sum(exact_weights.values())
    for i in sorted(exact_weights, key=lambda i: sizes[i] / exact_weights[i]):
        targets[i] = min(
            total * exact_weights[i] / remaining_weight, Fraction(max_epochs * sizes[i])
        )
        total = total - targets[i]
        remaining_weight = remaining_weight - exact_weights[i]
    return targets


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` selected by its key.

    Uses a Feistel network over the next power of four, with cycle walking until the value is back in range.
    """
    half_bits = ((np.frexp(sizes - 1)[1] + 1) // 2).astype(np.uint64)
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_no in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix64(right * GOLDEN_GAMMA + keys[pending] + np.uint64(round_no)) & mask
            )
        values[pending] = (left << bits) | right
        pending = pending[values[pending].view(np.int64) >= sizes[pending]]
    return values.view(np.int64)


class _Schedule:
    """Assigns blocks to slots, given each source's size and token quota."""

    def __init__(
        self,
        sizes: np.ndarray,
        quotas: np.ndarray,
        block_tokens: int,
        shard_slots: int,
        seed: int,
    ):
        self.sizes = sizes
        self.quotas = quotas
        self.block_tokens = block_tokens
        self.seed = seed
        self.blocks = -(-sizes // block_tokens)
        epochs, remainder = np.divmod(quotas, np.maximum(sizes, 1))
        self.slots = epochs * self.blocks - (-remainder // block_tokens)
        self.shards = math.ceil(self.slots.sum() / shard_slots)
        self.stretches = math.ceil(self.shards / _SHARDS_PER_GROUP)

    def draw(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_id in batch["id"].to_pylist():
                yield from self._stretch(group_id)

    def _stretch(self, group_id: int) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([self.seed, group_id])
        first_shard = group_id * _SHARDS_PER_GROUP
        end_shard = min((group_id + 1) * _SHARDS_PER_GROUP, self.shards)
        used = self._slots_before(first_shard)
        limits = self._slots_before(end_shard)
        for shard in range(first_shard, end_shard):
            counts = _capped_multinomial(
                rng, int((limits - used).sum()) // (end_shard - shard), limits - used
            )
            sources = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
            blocks = self._fill(sources, concat_ranges(used, counts))
            slots = rng.permutation(len(sources))
            yield pa.record_batch(
                {
                    "shard": np.full(len(slots), shard),
                    "slot": slots,
                    "source_no": sources,
                    **blocks,
                }
            )
            used = used + counts

    def _slots_before(self, shard: int) -> np.ndarray:
        """Count each source's slots before ``shard``. Rounding is staggered to spread small sources across shards."""
        rounding_offsets = np.arange(len(self.slots)) * self.shards // len(self.slots)
        return (self.slots * shard + rounding_offsets) // self.shards

    def _fill(
        self, sources: np.ndarray, slot_indexes: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Assign a block to each per-source slot index. A partial final block comes last in every epoch."""
        sizes = self.sizes[sources]
        epochs, positions = np.divmod(slot_indexes, self.blocks[sources])
        keys = mix64(mix64(epochs * len(self.sizes) + sources) + np.uint64(self.seed))
        blocks = positions.copy()
        full_blocks = sizes // self.block_tokens
        is_full = positions < full_blocks
        blocks[is_full] = permute(
            positions[is_full], full_blocks[is_full], keys[is_full]
        )
        remaining_tokens = (
            np.minimum(self.quotas[sources] - epochs * sizes, sizes)
            - positions * self.block_tokens
        )
        return dict(
            epoch=epochs,
            block=blocks,
            tokens=np.minimum(remaining_tokens, self.block_tokens),
        )


def _capped_multinomial(
    rng: np.random.Generator, num_draws: int, capacities: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts weighted by ``capacities``, resampling draws that exceed a source's capacity."""
    counts = np.zeros_like(capacities)
    while remaining_draws := num_draws - counts.sum():
        available = capacities - counts
        counts += np.minimum(
            rng.multinomial(remaining_draws, available / available.sum()), available
        )
    return counts


def _source_sizes(doc_sizes: DataFrame) -> tuple[list[Source], list[int]]:
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(F.asc_nulls_last("source"))
    )
    rows = totals.limit(_MAX_SOURCES + 1).collect()
    if len(rows) > _MAX_SOURCES:
        raise ValueError(
            f"a mix takes at most {_MAX_SOURCES} sources; group them more coarsely"
        )
    return [name for name, _ in rows], [size for _, size in rows]


def _tokens() -> Column:
    return F.regexp_extract_all(null_to_empty("text"), F.lit(WORD), 0)


def _slice_tokens(tokens: Column, span: Column) -> Column:
    return F.slice(
        tokens,
        (span["start"] + 1).cast("int"),
        (span["end"] - span["start"]).cast("int"),
    )
