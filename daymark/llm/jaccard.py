"""Exact Jaccard similarity join on word shingles, computed as a blocked sparse self-product of the incidence matrix.

Documents with identical shingle sets form an equivalence *class*, represented by the row with the smallest ID. Two
rows *match* if their similarity is at least the threshold t. Three filters prune the search:

- Overlap filter: a row that shares less than a fraction t of its shingles cannot match any other row.
- Prefix filter: matching rows must share a column in their *prefixes*, the rarest entries without which the
  required overlap cannot be reached.
- Positional filter: each row's remaining weight from that column onwards bounds the size of the other row.

Similar rows are grouped into *blocks* of bounded size, and a pair of blocks (a *tile*) is only multiplied if their
prefixes overlap. Columns *scattered* over so many blocks that nearly all would be paired are blocked separately by
``cells``. Candidate row pairs are never materialized, and no results are capped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.llm.cells import cell_rows
from daymark.llm.documents import deduplicate_by_id
from daymark.llm.incidence import incidence_rows, shingle_sets
from daymark.llm.tiles import CooBlock, local_components, find_similar_pairs
from daymark.model import to_ddl
from daymark.operators.components import connected_components
from daymark.operators.skew import lookup_join, salt_hot_keys, salted_join
from daymark.runtime import get_shuffle_partitions
from daymark.storage.scratch import materialize

# A row with more entries than this counts as multiple rows when sizing blocks.
_ENTRIES_PER_ROW = 256
# A column seeds a cluster if its rows would fill at least this fraction of a block.
_CROWD_SHARE = 1 / 8
# A column is scattered if tiling would replicate its rows more than this many times per prefix entry.
_COPIES_PER_ENTRY = 4


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus indexed for the similarity join. ``classes`` has columns ``doc_id``, ``n_shingles`` and ``class_id``."""

    classes: DataFrame
    matrix: DataFrame
    threshold: Fraction
    block_rows: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        block_rows: int = 512,
        bucket_entries: int = 2**20,
    ) -> JaccardJoin:
        """Build the incidence matrix from each document's distinct ``width``-word shingles, lowercasing ASCII letters.

        A text with fewer words yields one shingle. A text that is null or has no words has an empty set, forms its
        own class and never matches. Null and duplicate IDs are handled by ``deduplicate_by_id``; other columns are
        ignored. ``block_rows`` and ``bucket_entries`` bound task memory and do not affect the result. Texts are never
        truncated, the threshold is inclusive, and empty input produces empty output.
        """
        if not 0 < threshold <= 1:
            raise ValueError(
                f"expected a threshold above 0 and at most 1; got {threshold}"
            )
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        docs = deduplicate_by_id(docs, "text").withColumn(
            "doc_id", F.col("doc_id").cast("bigint")
        )
        sets = shingle_sets(docs, width)
        non_empty = sets.filter(F.col("size") > 0)
        representatives = materialize(
            non_empty.groupBy("digest", "size").agg(F.min("doc_id").alias("class_id")),
            "classes",
        )
        classes = salted_join(
            sets.drop("recurring"), representatives, ["digest", "size"]
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("class_id", "doc_id").alias("class_id"),
        )
        rows = incidence_rows(docs, sets, width, bucket_entries)
        class_rows = rows.join(
            representatives.select(F.col("class_id").alias("doc_id"), "size"), "doc_id"
        )
        return cls(
            classes,
            materialize(_with_prefixes(class_rows, exact_threshold), "matrix"),
            exact_threshold,
            block_rows,
        )

    def pairs(self) -> DataFrame:
        """Return each matching pair of classes once, as ``class_id``, the larger ``other_id`` and ``similarity``."""
        threshold = self.threshold

        def find_tile_pairs(
            left: CooBlock, right: CooBlock, is_diagonal: bool
        ) -> tuple[np.ndarray, ...]:
            left_ids, right_ids, similarities = find_similar_pairs(
                left, right, threshold
            )
            mask = (left_ids < right_ids) | (not is_diagonal)
            return (
                np.minimum(left_ids, right_ids)[mask],
                np.maximum(left_ids, right_ids)[mask],
                similarities[mask],
            )

        rows = self.matrix.withColumn("centre", F.lit(None).cast("bigint"))
        matches = self._multiply(
            rows,
            find_tile_pairs,
            dict(class_id="bigint", other_id="bigint", similarity="double"),
        )
        return matches.groupBy("class_id", "other_id").agg(
            F.max("similarity").alias("similarity")
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` for each document.

        ``component_id`` is the smallest ID in the document's connected component. A cluster of near-duplicates has
        quadratically many edges, but few are needed for connectivity. Rows that match the same centre are therefore
        not compared with each other, and each tile emits its local components instead of its edges.
        """
        threshold = self.threshold

        def find_tile_components(
            left: CooBlock, right: CooBlock, _: bool
        ) -> tuple[np.ndarray, ...]:
            return local_components(*find_similar_pairs(left, right, threshold)[:2])

        rows = materialize(self._with_centres(), "centred")
        clustered = rows.filter(F.col("centre").isNotNull())
        star_edges = clustered.select(
            F.explode(F.array("doc_id", "centre")).alias("node"),
            F.col("centre").alias("link"),
        )
        edges = self._multiply(
            rows, find_tile_components, dict(node="bigint", link="bigint")
        ).unionByName(star_edges)
        labels = materialize(
            connected_components(materialize(edges.distinct(), "links")), "labels"
        )
        component_ids = labels.groupBy("component").agg(
            F.min("node").alias("component_id")
        )
        labelled_nodes = salted_join(
            labels, component_ids, ["component"], max_rows=labels.count()
        )
        class_components = labelled_nodes.select(
            F.col("node").alias("class_id"), "component_id"
        )
        return salted_join(self.classes, class_components, ["class_id"]).select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "class_id").alias("component_id"),
            "class_id",
        )

    def _with_centres(self) -> DataFrame:
        """Add ``centre``: the ID of the most typical row in each row's cluster, or null unless the two match.

        Rows are grouped by one key column, ``lead``, and each group is represented by its most typical row. That row
        is a candidate centre for every column in its prefix. The group is assigned the best candidate across the
        representative's columns up to and including ``lead``.
        """
        entries = F.map_from_arrays("columns", "weights")
        lead_position = F.greatest("short_prefix", F.lit(1))
        candidate = F.struct(
            (F.col("commonness") / F.col("size")).alias("typicality"), "doc_id"
        )
        rows = self.matrix.withColumn("lead", F.element_at("columns", lead_position))
        groups = rows.groupBy("lead").agg(
            F.max(candidate)["doc_id"].alias("doc_id"), F.count("*").alias("followers")
        )
        representatives = self.matrix.withColumn("columns", _prefix()).join(
            groups, "doc_id"
        )
        candidates = (
            representatives.select(
                F.explode("columns").alias("column"),
                candidate.alias("offer"),
                "followers",
            )
            .groupBy("column")
            .agg(F.max("offer").alias("offer"), F.sum("followers").alias("followers"))
            .filter(F.col("followers") >= self.block_rows * _CROWD_SHARE)
        )
        probe_keys = representatives.select(
            "lead", F.explode(F.slice("columns", 1, lead_position)).alias("column")
        )
        centre_ids = (
            probe_keys.join(candidates, "column")
            .groupBy("lead")
            .agg(F.max("offer")["doc_id"].alias("doc_id"))
        )
        centres = (
            materialize(centre_ids, "crowds")
            .join(self.matrix, "doc_id")
            .select(
                "lead",
                F.struct("doc_id", "size", entries.alias("entries")).alias("centre"),
            )
        )
        shared = F.map_zip_with(
            entries,
            "centre.entries",
            lambda _, left, right: F.when(left == right, left),
        )
        overlap = F.aggregate(
            F.array_compact(F.map_values(shared)),
            F.lit(0).cast("bigint"),
            lambda acc, x: acc + x,
        )
        min_ratio = self.threshold / (1 + self.threshold)
        is_match = (
            overlap * min_ratio.denominator
            >= (F.col("size") + F.col("centre.size")) * min_ratio.numerator
        )
        joined = salted_join(rows, centres, ["lead"], max_rows=self.matrix.count())
        return joined.withColumn(
            "centre", F.when(is_match, F.col("centre.doc_id"))
        ).drop("lead")

    def _in_blocks(self, rows: DataFrame) -> DataFrame:
        """Assign each row a ``block`` by centre and size, or by anchor if it has no centre, splitting large groups.

        Blocks with the same ``party`` key need not be compared, since all their rows match the same centre.
        """
        has_centre = F.col("centre").isNotNull()
        group_key = F.struct(
            has_centre.alias("is_linked"),
            F.coalesce("centre", "anchor").alias("key"),
            F.when(has_centre, F.col("size")).otherwise(0).alias("size"),
        )
        keyed_rows = rows.withColumn("group", group_key)
        load = F.sum(F.greatest(F.size("columns") / _ENTRIES_PER_ROW, F.lit(1)))
        large_groups = (
            keyed_rows.groupBy("group")
            .agg(F.ceil(load / self.block_rows).alias("pieces"))
            .filter("pieces > 1")
        )
        block = F.col("group").withField(
            "piece", F.pmod(F.xxhash64("doc_id"), F.coalesce("pieces", F.lit(1)))
        )
        cluster_key = F.when(
            has_centre, block.withField("size", F.lit(0)).withField("piece", F.lit(0))
        ).otherwise(block)
        joined = salted_join(
            keyed_rows,
            materialize(large_groups, "pieces"),
            ["group"],
            max_rows=rows.count(),
        )
        return joined.withColumns({"block": block, "party": cluster_key})

    def _multiply(
        self,
        rows: DataFrame,
        tile_fn: Callable[[CooBlock, CooBlock, bool], tuple[np.ndarray, ...]],
        schema: dict[str, str],
    ) -> DataFrame:
        """Apply ``tile_fn`` to each block pair that may contain a match. Its output must conform to ``schema``."""

        def process_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for left, right in zip(batch["ours"], batch["theirs"]):
                    left_block = CooBlock.of(left.values)
                    result = tile_fn(
                        left_block,
                        CooBlock.of(right.values) if right.is_valid else left_block,
                        not right.is_valid,
                    )
                    if len(result[0]):
                        yield pa.record_batch(dict(zip(schema, result)))

        return self._tiles(rows).mapInArrow(process_tiles, to_ddl(schema))

    def _tiles(self, rows: DataFrame) -> DataFrame:
        """Return the rows of each candidate block pair as ``ours`` and ``theirs`` (null for diagonal tiles).

        Matching rows are paired through their first shared column: in a cell if that column is scattered, and in
        their regular blocks otherwise.
        """
        blocked_rows = self._in_blocks(rows)
        bounds = _prefix_bounds(blocked_rows, self.threshold)
        scattered = _scattered_columns(bounds)
        if scattered.isEmpty():
            return _candidate_tiles(blocked_rows, bounds)
        cell_blocks = self._in_blocks(
            cell_rows(rows, scattered, self.threshold, self.block_rows)
        )
        regular_tiles = _candidate_tiles(
            blocked_rows, lookup_join(bounds, scattered, ["column"], "left_anti")
        )
        return regular_tiles.unionByName(
            _candidate_tiles(cell_blocks, _prefix_bounds(cell_blocks, self.threshold))
        )


def _with_prefixes(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Add the ``prefix`` and ``short_prefix`` lengths. The short prefix suffices for the smaller row of a pair.

    Rows with an empty prefix are dropped, and ``remaining`` is truncated to the prefix length.
    """

    def prefix_length(min_ratio: Fraction) -> Column:
        scaled_min_overlap = F.col("size") * min_ratio.numerator
        return F.size(
            F.filter(
                "remaining",
                lambda remaining: remaining * min_ratio.denominator
                >= scaled_min_overlap,
            )
        )

    lengths = {
        "prefix": prefix_length(threshold),
        "short_prefix": prefix_length(2 * threshold / (1 + threshold)),
    }
    return (
        rows.withColumns(lengths)
        .filter(F.col("prefix") > 0)
        .withColumn("remaining", _prefix("remaining"))
    )


def _prefix(array_col: str = "columns") -> Column:
    return F.slice(array_col, 1, F.col("prefix"))


def _prefix_bounds(blocked_rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute the minimum row size and maximum matching size for each prefix ``column`` and ``block``.

    ``entries`` counts the rows with that column in their prefix, and ``rows`` weights each by 1 / prefix length.
    """
    sizes_per_overlap = (1 + threshold) / threshold
    max_match_size = F.col(
        "remaining"
    ) * sizes_per_overlap.numerator / sizes_per_overlap.denominator - F.col("size")
    zipped = F.arrays_zip(_prefix().alias("column"), "remaining")
    entries = blocked_rows.select("party", "block", "size", "prefix", F.inline(zipped))
    bounds = entries.groupBy("column", "party", "block").agg(
        F.min("size").alias("size"),
        F.max(max_match_size).alias("limit"),
        F.bool_or(max_match_size >= F.col("size")).alias("is_short"),
        F.count("*").alias("entries"),
        F.sum(1 / F.col("prefix")).alias("rows"),
    )
    return materialize(bounds, "prefixes")


def _scattered_columns(bounds: DataFrame) -> DataFrame:
    """Find each ``column`` whose rows are cheaper to group by column than to replicate to every tile of their blocks.

    A block's fan-out is estimated without pairing blocks, from its most widely shared column and from the number of
    distinct minimum or maximum ``party`` hashes across its columns. A poor estimate only affects performance.
    """
    cluster_hash = F.xxhash64("party")
    is_unclustered_short = F.col("is_short") & ~F.col("block.is_linked")
    column_stats = bounds.groupBy("column").agg(
        F.count_if(is_unclustered_short).alias("blocks"),
        F.min(cluster_hash).alias("first"),
        F.max(cluster_hash).alias("last"),
        F.bool_or("is_short").alias("can_meet"),
    )
    shared_columns = materialize(
        column_stats.filter(F.col("can_meet") & (F.col("first") < F.col("last"))),
        "crossing",
    )
    shared_bounds = lookup_join(
        bounds.select("column", "block", "entries", "rows"),
        shared_columns,
        ["column"],
        "inner",
    )
    fanout = F.greatest(
        F.max("blocks"),
        *(F.approx_count_distinct(name, 0.2) for name in ("first", "last")),
    )
    block_fanouts = materialize(
        shared_bounds.groupBy("block").agg(fanout.alias("partners")), "partners"
    )
    replication_factor = F.sum(F.col("rows") * F.col("partners")) / F.sum("entries")
    costs = (
        shared_bounds.join(block_fanouts, "block")
        .groupBy("column")
        .agg(replication_factor.alias("copies"))
    )
    return materialize(
        costs.filter(F.col("copies") > _COPIES_PER_ENTRY).select("column"), "scattered"
    )


def _candidate_tiles(blocked_rows: DataFrame, bounds: DataFrame) -> DataFrame:
    members = F.collect_list(F.struct("doc_id", "size", "columns", "weights"))
    blocks = blocked_rows.groupBy("block").agg(members.alias("ours"))
    off_diagonal_tiles = (
        _meeting_blocks(bounds.drop("entries", "rows"))
        .join(blocks, "block")
        .join(blocks.toDF("other_block", "theirs"), "other_block")
        .repartition(
            get_shuffle_partitions(blocked_rows.sparkSession), "block", "other_block"
        )
    )
    diagonal_tiles = blocks.filter(~F.col("block.is_linked") & (F.size("ours") > 1))
    return off_diagonal_tiles.unionByName(
        diagonal_tiles, allowMissingColumns=True
    ).select("ours", "theirs")


def _meeting_blocks(bounds: DataFrame) -> DataFrame:
    """Return each ``block`` and ``other_block`` that differ in ``party`` and share a prefix column within size bounds.

    Blocks are joined to distinct ``party`` keys first and only then to those keys' blocks, so pairs with the same
    key are never generated.
    """
    other_bounds = bounds.filter("is_short").toDF(
        "column", *(f"other_{name}" for name in bounds.columns[1:])
    )
    bounds, other_bounds, join_keys = salt_hot_keys(
        bounds, other_bounds, ["column"], max_rows=bounds.count()
    )
    candidates = (
        bounds.join(
            materialize(
                other_bounds.select(*join_keys, "other_party").distinct(), "parties"
            ),
            join_keys,
        )
        .filter(F.col("party") != F.col("other_party"))
        .join(other_bounds, [*join_keys, "other_party"])
        .filter(
            (F.col("size") <= F.col("other_limit"))
            & (F.col("other_size") <= F.col("limit"))
        )
    )
    ordered_pair = F.least("block", "other_block").alias("block"), F.greatest(
        "block", "other_block"
    ).alias("other_block")
    return candidates.select(*ordered_pair).distinct()
