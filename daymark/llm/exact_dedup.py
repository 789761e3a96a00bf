"""Exact duplicates by deterministic block naming (Karp, Miller and Rosenberg). Built-in functions only.

Texts are cut into blocks of a fixed size. Sorting brings equal blocks together, and each distinct block
gets an integer *name*. Then adjacent names are paired and the pairs are named in the same way, level by
level, until a document has a single name. Blocks are compared byte for byte, so no collision is possible,
and no shuffled row is larger than a block however long a text is.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.llm.documents import SPACE, bind, deduplicate_by_id, null_to_empty
from daymark.operators.skew import find_hot_keys, salted_join
from daymark.runtime import get_shuffle_partitions
from daymark.storage.scratch import materialize

# A block is a hundred times the size of an ordinary row, so few copies of one are already worth spreading.
_MIN_HOT_COPIES = 500


def normalized_text() -> Column:
    """``text`` with each run of white space as one space. Null counts as empty."""
    return F.regexp_replace(null_to_empty("text"), rf"{SPACE}{{2,}}|[\x09-\x0D]", " ")


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Per document ``doc_id``, ``keep_id``, ``group_size`` and ``kept``.

    Documents with the same ``normalized_text`` form a group, of which the smallest id is kept. Null and empty
    texts are one group. Missing and repeated ids are treated as in ``identified``; other columns are ignored.
    Texts of any length are compared whole, and no rows give none.
    """
    named = document_identities(docs, block_bytes)
    groups = named.groupBy("level", "name").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    copies = materialize(groups.filter(F.col("group_size") > 1), "groups")
    keep_id = F.coalesce("keep_id", "doc_id")
    return salted_join(named, copies, ["level", "name"]).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )


def document_identities(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """``doc_id`` with a ``level`` and ``name`` that two documents share exactly if their texts are equal."""
    symbols = materialize(
        _blocks(deduplicate_by_id(docs, "text"), block_bytes), "blocks"
    )
    finished = []
    for level in count():
        named = _assign_symbol_names(symbols)
        finished.append(
            named.filter(F.col("length") == 1).select(
                "doc_id", F.lit(level).alias("level"), "name"
            )
        )
        if symbols.filter(F.col("length") > 1).isEmpty():
            return reduce(DataFrame.unionByName, finished)
        symbols = materialize(
            _pair_adjacent_names(named.filter(F.col("length") > 1)), "pairs"
        )


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Each block as a ``symbol``, with its ``index`` and its document's ``length`` in symbols."""

    def cut(encoded: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(encoded), F.lit(1)), F.lit(block_bytes)
        )
        blocks = F.transform(
            starts, lambda start: F.substring(encoded, start, block_bytes)
        )
        return F.arrays_zip(
            blocks.alias("symbol"),
            F.array_repeat(F.size(starts), F.size(starts)).alias("length"),
        )

    blocks = bind(normalized_text().cast("binary"), cut)
    return docs.select("doc_id", F.posexplode(blocks).alias("index", "block")).select(
        "doc_id", "index", "block.*"
    )


def _pair_adjacent_names(named: DataFrame) -> DataFrame:
    """The symbols of the next level. A last name without a partner is paired with null."""
    left, right = (
        F.max(F.when(F.col("index") % 2 == side, F.col("name"))) for side in (0, 1)
    )
    halved = [
        F.shiftright("index", 1).alias("index"),
        F.shiftright(F.col("length") + 1, 1).alias("length"),
    ]
    return named.groupBy("doc_id", *halved).agg(
        F.struct(left.alias("left"), right.alias("right")).alias("symbol")
    )


def _assign_symbol_names(symbols: DataFrame) -> DataFrame:
    """Replace each symbol by a ``name``: the position of its first copy once the symbols are sorted.

    Hashes only decide where a symbol is sorted. The copies of a hot symbol are dealt into pieces that are
    named apart; one *witness* per piece keeps its symbol, so that all pieces can take the least of their names.
    """
    hot = find_hot_keys(symbols, ["symbol"], least_rows=_MIN_HOT_COPIES)
    dealt, address = (
        (symbols, ["hash"])
        if hot is None
        else (hot.deal(symbols, "piece"), ["hash", "piece"])
    )
    in_order = (
        dealt.withColumn("hash", F.xxhash64("symbol"))
        .repartition(get_shuffle_partitions(symbols.sparkSession), *address)
        .sortWithinPartitions(*address, "symbol")
        .withColumn("position", F.monotonically_increasing_id())
        .withColumn(
            "name", F.min("position").over(Window.partitionBy(*address, "symbol"))
        )
    )
    columns = ["doc_id", "index", "length", "name"]
    if hot is None:
        return materialize(in_order.select(*columns), "names")
    witness = F.when((F.col("position") == F.col("name")) & hot.is_hot, F.col("symbol"))
    named = materialize(in_order.select(*columns, witness.alias("witness")), "names")
    # One row per piece of a hot symbol; the shuffle partition count bounds the numbers of both.
    least_names = named.filter(F.col("witness").isNotNull()).select(
        "name", F.min("name").over(Window.partitionBy("witness")).alias("least_name")
    )
    united = named.join(F.broadcast(materialize(least_names, "pieces")), "name", "left")
    return united.withColumn("name", F.coalesce("least_name", "name")).select(*columns)
