"""Mix sources to target weights by weighted fair queueing, in DataFrame functions only."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from valustream.llm.shared import SPACES, word_count, written

#: Parts into which each source's shuffled order is cut, so that running totals of a source
#: that holds most of the corpus are summed by many tasks.
ORDER_PARTS = 1024
#: Documents longer than this share of the mix are queued in pieces of that size.
LONGEST_PIECE = 1 / 65536
#: Ranges of virtual time by which the queue is sorted; time 1 is when all sources reach their targets.
TIME_RANGES = 4096


def source_targets(sizes: DataFrame, weights=(5, 2, 1), budget: float = 1.5, max_copies: int = 2) -> DataFrame:
    """Words each source may contribute: (source, source_size, target).

    ``sizes`` has one row per source with ``source_size``.  Sources in code-point order, null
    last, take the weights in turn and share ``budget`` times all words.  No target exceeds
    ``max_copies`` times its source; what is left over is shared again by weight.  That fixed
    point is one water level: every source below its bound gets weight times level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fullness = Window.orderBy("fills_at", "turn")
    below = fullness.rowsBetween(Window.unboundedPreceding, -1)
    rest = fullness.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") % len(weights) + 1).cast("int"))
    return (
        sizes.withColumn("turn", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("bound", F.col("source_size") * F.lit(float(max_copies)))
        .withColumn("fills_at", F.col("bound") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(budget)))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("bound").over(below), F.lit(0.0))) / F.sum("weight").over(rest))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "turn", "level"))).over(everything)["level"])
        .withColumn("target", F.least("bound", F.coalesce(F.col("weight") * F.col("level"), F.col("bound"))))
        .select("source", "source_size", "target")
    )


def schedule(docs: DataFrame, weights=(5, 2, 1), budget: float = 1.5, max_copies: int = 2, seed: int = 7, keep: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` with its place in the mix.

    Each source's documents are shuffled by a seeded hash.  A document's virtual finish is the
    words its source has sent by its end, divided by the source's target.  The mix takes
    all sources' documents in the order of virtual finish until the total budget is used up.  Very long
    documents are queued in pieces, so the last one can be taken in part and every source comes near its target.
    A source that must send more than it has starts over, at most ``max_copies`` times.

    The sized rows are written once, with all columns or only those to ``keep``, which must include
    ``doc_id`` and ``source``; so texts are split into words only once.

    Adds ``size``, ``source_size``, ``target``, ``starts_at`` (words), ``virtual_finish`` (of
    the first copy; null if the source has no words) and ``taken``.  Columns of these names in
    ``docs`` are replaced.  Null texts have size 0 and take nothing.
    """
    own = ("size", "source_size", "target", "starts_at", "virtual_finish", "taken")
    shuffled = F.xxhash64(F.lit(seed), F.col("doc_id"))
    kept = [F.col(f"`{c}`") for c in keep or docs.columns if c not in own]
    sized = written(docs.select(*kept, word_count(F.col("text")).alias("size")), "sizes")
    sized = (
        sized.withColumn("_order", shuffled)
        .withColumn("_part", F.shiftrightunsigned("_order", 64 - ORDER_PARTS.bit_length() + 1).cast("int"))
        .withColumn("_unnamed", F.col("source").isNull()).withColumn("_name", F.coalesce("source", F.lit("")))
    )
    parts = sized.groupBy("source", "_part").agg(F.sum("size").alias("_part_size"))
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("_before", F.coalesce(F.sum("_part_size").over(before), F.lit(0)))
    targets = source_targets(parts.groupBy("source").agg(F.sum("_part_size").alias("source_size")), weights, budget, max_copies)
    offsets = starts.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")).select(
        F.col("s.source").isNull().alias("_unnamed"), F.coalesce("s.source", F.lit("")).alias("_name"), "s._part", "_before", "source_size", "target")
    # The window and the join are dealt by the same columns, so texts are shuffled once for both.
    place = ["_name", "_unnamed", "_part"]
    within = Window.partitionBy(*place).orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(offsets, place)
        .withColumn("starts_at", F.col("_before") + F.col("_within"))
        .withColumn("virtual_finish", F.when(F.col("target") > 0, (F.col("starts_at") + F.col("size")) / F.col("target")))
    )
    total = targets.agg(F.round(F.sum("target")).cast("long")).first()[0] or 0
    piece = math.ceil(total * LONGEST_PIECE) or 1
    end = _end_of_mix(placed, total, piece, max_copies)
    sent = F.array(*[_sent(copy, piece, end) for copy in range(max_copies)])
    return (
        placed.withColumn("_sent", sent)
        .withColumn("taken", F.aggregate("_sent", F.lit(0).cast("long"), lambda a, x: a + x))
        .drop("_order", "_within", "_before", *place)
    )


def _pieces(piece: int) -> Column:
    """Words of a document up to the end of each of its pieces."""
    ends = F.transform(F.sequence(F.lit(1), F.ceil(F.col("size") / piece)), lambda i: F.least(i * F.lit(piece), F.col("size")))
    return F.when((F.col("size") > 0) & (F.col("target") > 0), ends).otherwise(F.array().cast("array<bigint>"))


def _turn(copy: Column | int, upto: Column) -> Column:
    """Place in the queue of the piece that ends ``upto`` words into a copy: virtual finish, then source."""
    finish = (F.col("starts_at") + F.lit(copy) * F.col("source_size") + upto) / F.col("target")
    return F.struct(finish.alias("finish"), F.col("source").isNull().alias("unnamed"), F.coalesce("source", F.lit("")).alias("source"))


def _end_of_mix(placed: DataFrame, total: int, piece: int, max_copies: int) -> Row | None:
    """Turn of the last piece that the budget of ``total`` words still covers; None if it covers none.

    The queue is dealt into ranges of virtual time.  Their sums say in which one the budget ends, and only that one is
    put in order.  By time 2 the budget is always used up.
    """
    size = lambda upto: upto - F.floor((upto - 1) / piece) * piece
    turns = lambda copy: F.transform(_pieces(piece), lambda upto: F.struct(_turn(copy, upto).alias("turn"), size(upto).alias("words")))
    queue = placed.select(F.inline(F.flatten(F.array(*map(turns, range(max_copies)))))).where("turn.finish <= 2").withColumn("range", F.floor(F.col("turn.finish") * TIME_RANGES))
    queue = written(queue, "queue")
    by_range = Window.orderBy("range")
    ranges = (
        queue.groupBy("range").agg(F.sum("words").alias("words"), F.max("turn").alias("last"))
        .withColumn("upto", F.sum("words").over(by_range))
    )
    whole = ranges.where(F.col("upto") <= total).agg(F.max(F.struct("range", "upto", "last")).alias("w")).first().w
    cut = ranges.where(F.col("upto") > total).agg(F.min("range")).first()[0]
    last = whole.last if whole else None
    if cut is None:
        return last
    before = whole.upto if whole else 0
    inside = queue.where(F.col("range") == cut).withColumn("upto", before + F.sum("words").over(Window.partitionBy("range").orderBy("turn")))
    return inside.where(F.col("upto") <= total).agg(F.max("turn")).first()[0] or last


def _sent(copy: int, piece: int, end: Row | None) -> Column:
    """Words of a document's copy that the mix takes, given its last turn."""
    if end is None:
        return F.lit(0).cast("long")
    last = F.struct(F.lit(end.finish).alias("finish"), F.lit(end.unnamed).alias("unnamed"), F.lit(end.source).alias("source"))
    return F.coalesce(F.array_max(F.filter(_pieces(piece), lambda upto: _turn(copy, upto) <= last)), F.lit(0)).cast("long")


def mix(docs: DataFrame, weights=(5, 2, 1), budget: float = 1.5, max_copies: int = 2, seed: int = 7) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, one row per copy, in the order of virtual finish.

    A copy that the budget cuts keeps its first words.  Documents without words and those
    beyond the cut are left out.
    """
    placed = schedule(docs, weights, budget, max_copies, seed)
    copies = placed.withColumn("_copy", F.explode(F.array(*[
        F.struct(F.lit(c).alias("n"), F.col("_sent")[c].alias("words")) for c in range(max_copies)]))).where("_copy.words > 0")
    boundary = f"(?<=[{SPACES}])(?=[^{SPACES}])"
    cut = F.array_join(F.slice(F.split(F.ltrim("text", F.lit(SPACES)), boundary), F.lit(1), F.col("_copy.words").cast("int")), "")
    finish = (F.col("starts_at") + F.col("_copy.n") * F.col("source_size") + F.col("size")) / F.col("target")
    return (
        copies.withColumn("text", F.when(F.col("_copy.words") < F.col("size"), cut).otherwise(F.col("text")))
        .withColumn("_finish", finish)
        .orderBy("_finish", "source", "doc_id")
        .select(*docs.columns)
    )
