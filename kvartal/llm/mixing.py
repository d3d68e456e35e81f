"""Mix sources to target weights by weighted fair queueing over shuffled documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from kvartal.llm.shared import WORD_PATTERN, stored

#: Slices into which each source's shuffled documents, and the mix's virtual time, are cut. More
#: slices make smaller tasks and change no result.
SLICES = 4096


def source_targets(
    sizes: DataFrame, weights: Sequence[int] = (3, 1, 2), budget: float = 1.5, most_passes: int = 2
) -> DataFrame:
    """``source, source_size, target``: how many words the mix wants of each source.

    Sources in order of their code points, null last, get ``weights`` in turn and share ``budget``
    times all words. A source gives at most ``most_passes`` times its words; what it can't give,
    the others share by weight, until no target is above its limit.

    The windows run over one row per source. Sources reach their limits in the order of weight per
    word, so one running total finds the level at which the rest is shared.
    """
    by_name = [F.col("source").isNull(), F.encode("source", "UTF-8")]
    in_turn = (F.row_number().over(Window.orderBy(*by_name)) - 1) % len(weights)
    weighed = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), in_turn))
        .withColumn("limit", F.col("source_size") * F.lit(float(most_passes)))
    )
    by_demand = Window.orderBy((F.col("weight") / F.greatest("source_size", F.lit(1))).desc(), *by_name)
    before = by_demand.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    words_left = budget * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # Words for each unit of weight if all sources before this one give their limit.
    level = weighed.withColumn("level", words_left / weight_left).withColumn("rank", F.row_number().over(by_demand))
    # The first source that stays under its limit sets the level for all after it.
    under = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("rank"))
    shared = F.min_by("level", under).over(everything)
    target = F.least("limit", F.coalesce(shared * F.col("weight"), "limit"))
    return level.select("source", "source_size", target.alias("target"))


def fair_mix(
    docs: DataFrame,
    weights: Sequence[int] = (3, 1, 2),
    budget: float = 1.5,
    most_passes: int = 2,
    seed: int = 17,
) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` for every row; sizes are word counts.

    Documents are shuffled by a hash of their id. A copy's virtual finish time is the running total
    of its source's words up to it, over all passes, divided by the source's target. The mix is all
    copies in order of that time, cut where their words reach the sum of the targets. ``taken`` is
    the document's size times its copies in the mix.

    Running totals add up slices first and then go through each slice, so a source with any share
    of the rows spreads over many tasks.

    Null and empty texts have size 0 and give nothing; null sources are one source. Repeated rows
    and ids are documents of their own, and a null id is an id like others. An empty table gives an
    empty result. Other columns are ignored.
    """
    text_key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.substring("text", 1, 200))
    sizes = stored(
        docs.select(
            F.col("doc_id").cast("long"),
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
            text_key.alias("place"),
        ).withColumn("slice", F.pmod("place", F.lit(SLICES))),
        "mix-sizes",
    )
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        sizes.groupBy("source", "slice")
        .agg(F.sum("size").alias("words"))
        .select("source", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    )
    up_to = Window.partitionBy("source", "slice").orderBy("place", "doc_id", "size")
    running = sizes.withColumn("running", F.sum("size").over(up_to.rowsBetween(Window.unboundedPreceding, 0)))
    targets = source_targets(sizes, weights, budget, most_passes)
    same_source = F.col("a.source").eqNullSafe(F.col("b.source"))
    queue = stored(
        running.alias("a")
        .join(slices.alias("b"), same_source & (F.col("a.slice") == F.col("b.slice")))
        .select("a.*", (F.col("before") + F.col("running")).alias("total"))
        .alias("a")
        .join(targets.alias("b"), same_source)
        .select("a.*", "b.source_size", "b.target"),
        "mix-queue",
    )

    def finish(copy: int) -> Column:
        return (F.col("total") + copy * F.col("source_size")) / F.col("target")

    def order(copy: int) -> Column:
        return F.struct(finish(copy).alias("finish"), "place", F.coalesce("doc_id", F.lit(0)).alias("id"), "size")

    last = _last_in_budget(
        queue.where("size > 0").select(
            "size", F.explode(F.array(*[order(copy) for copy in range(most_passes)])).alias("order")
        ),
        queue.select("source", "target").distinct().agg(F.sum("target")).first()[0] or 0.0,
    )
    copies = F.lit(0)
    if last is not None:
        kinds = {"finish": "double", "place": "long", "id": "long", "size": "long"}
        end = F.struct(*[F.lit(last[name]).cast(kind).alias(name) for name, kind in kinds.items()])
        for copy in range(most_passes):
            copies = copies + F.when((F.col("size") > 0) & (order(copy) <= end), 1).otherwise(0)
    taken = (F.col("size") * copies).cast("long").alias("taken")
    return queue.select("doc_id", "source", "size", "source_size", "target", taken)


def _last_in_budget(copies: DataFrame, budget: float) -> Row | None:
    """The order of the last copy that fits when copies are taken in order up to ``budget`` words.

    Only the slice of virtual time in which the budget runs out is sorted.
    """
    # All sources end near time 1; whatever comes after time 2 is one slice.
    sliced = copies.withColumn("slice", F.floor(F.least(F.col("order.finish"), F.lit(2.0)) * SLICES))
    up_to = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    totals = sliced.groupBy("slice").agg(F.sum("size").alias("words"))
    totals = totals.withColumn("total", F.sum("words").over(up_to))
    over = totals.where(F.col("total") > budget).orderBy("slice").first()
    if over is None:
        row = copies.agg(F.max("order")).first()
        return row[0]
    start = over["total"] - over["words"]
    in_order = Window.orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    fits = (
        sliced.where(F.col("slice") == over["slice"])
        .withColumn("total", F.sum("size").over(in_order) + start)
        .where(F.col("total") <= budget)
    )
    row = fits.agg(F.max("order")).first()
    if row[0] is None:  # the budget ends between two slices
        row = sliced.where(F.col("slice") < over["slice"]).agg(F.max("order")).first()
    return row[0]
