"""Mix sources to target weights with a low-discrepancy schedule, in DataFrame operations only.

Each source lays its documents, shuffled, on a line of words and cuts it into blocks of equal
length.  Golden-ratio points mapped through the cumulative targets give every slot of the mix a
source, and the k-th slot of a source takes its k-th block.  So any stretch of the mix holds the
sources in nearly their target shares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from basketflow.session import materialize

# Points of the schedule are (slot * GOLDEN) mod CIRCLE: 2 ** 31 over the golden ratio, made odd.
CIRCLE, GOLDEN = 1 << 31, 1327217885
CELLS = 1024


def word_count(text: Column) -> Column:
    """Words of a text; white space is blank, tab, line feed, vertical tab, form feed and carriage return."""
    bare = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.length(bare) > 0, F.size(F.split(bare, "[ \\t\\n\\x0b\\f\\r]+"))).otherwise(0).cast("long")


def running_totals(rows: DataFrame, group: str, part: str, order: list[str], totals: dict[str, Column]) -> DataFrame:
    """Add, for each of ``totals``, the sum of its column over the earlier rows of the same group.

    Rows are ordered by ``part`` and then by ``order``.  A task sums one part of a group, and the
    sums of parts are added up on their own, so a group may hold any share of the rows.
    """
    rows = rows.withColumns({f"_{k}": v for k, v in totals.items()})
    within = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(group, part).agg(*(F.sum(f"_{k}").alias(f"_{k}") for k in totals))
    parts = parts.select(F.col(group).alias("_group"), F.col(part).alias("_part"),
                         *(F.coalesce(F.sum(f"_{k}").over(before), F.lit(0)).alias(f"_{k}_before") for k in totals))
    added = {k: F.coalesce(F.sum(f"_{k}").over(within), F.lit(0)) for k in totals}
    return (rows.withColumns(added).join(parts, F.col(group).eqNullSafe(F.col("_group")) & (F.col(part) == F.col("_part")))
            .withColumns({k: F.col(k) + F.col(f"_{k}_before") for k in totals})
            .drop("_group", "_part", *(f"_{k}" for k in totals), *(f"_{k}_before" for k in totals)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most_repeats: int) -> DataFrame:
    """(source, source_size, target): ``share`` of all words dealt out by weight.

    Sources by code point, null last, have the weights in turn.  A target stops at
    ``most_repeats`` times its source's size, and the others share the excess by weight until none
    is above.  Sources fill up in the order of size over weight, which gives the same in one pass.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(ranked) - 1) % len(weights) + 1)
    room = (F.col("source_size") * most_repeats).cast("double")
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    fuller = filling.rowsBetween(Window.unboundedPreceding, -1)
    # Weights are whole numbers, so the sum of those that follow is exact.
    rest = F.sum("weight").over(Window.partitionBy()) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    levels = (sources.withColumn("weight", weight.cast("double")).withColumn("room", room)
              .withColumn("fills_at", F.col("room") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(Window.partitionBy()) * share)
              .withColumn("level", (F.col("total") - F.coalesce(F.sum("room").over(fuller), F.lit(0.0))) / rest))
    # The first source that the level does not fill sets the level of all that follow.
    level = F.max(F.when(F.col("level") < F.col("fills_at"), F.col("level"))).over(Window.partitionBy())
    return levels.withColumn("final", level).select(
        "source", "source_size", F.least("room", F.coalesce(F.col("final") * F.col("weight"), "room")).alias("target"))


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """(source, block, slot): which block of which source each slot of the mix takes.

    Low-discrepancy points leave a source a few slots short of its target, or over it; slots over
    it are left out, and missing ones follow at the end.
    """
    needs = targets.where("target >= 0.5").withColumn("blocks", F.ceil(F.round("target") / block_words))
    upto = Window.orderBy(F.col("source").asc_nulls_last())
    ranges = materialize(needs.withColumn("high", F.sum("target").over(upto) / F.sum("target").over(Window.partitionBy()) * CIRCLE)
                         .withColumn("low", F.coalesce(F.lag("high").over(upto), F.lit(0.0))), "sources")
    n = ranges.agg(F.sum("blocks")).first()[0] or 0
    cell = CIRCLE // CELLS
    cells = ranges.select("source", "low", "high", "blocks", F.explode(F.sequence(
        F.floor(F.col("low") / cell), F.floor(F.least(F.col("high"), F.lit(CIRCLE - 1)) / cell))).alias("cell"))
    slots = targets.sparkSession.range(int(n)).select(
        F.col("id").alias("slot"), (F.col("id") % CIRCLE * GOLDEN % CIRCLE).alias("point"), F.floor(F.col("id") / 100_000).alias("part"))
    drawn = (slots.withColumn("cell", F.floor(F.col("point") / cell)).join(cells, "cell")
             .where("point >= low and point < high").select("source", "slot", "part", "blocks"))
    ranked = running_totals(drawn, "source", "part", ["slot"], {"block": F.lit(1)})
    have = drawn.groupBy("source").agg(F.count("*").alias("have"))
    short = (ranges.select(F.col("source").alias("wanted"), "blocks").join(have, F.col("wanted").eqNullSafe(F.col("source")), "left")
             .select("wanted", "blocks", F.coalesce("have", F.lit(0)).alias("have")).where("have < blocks")
             .select(F.col("wanted").alias("source"), F.explode(F.expr("sequence(have, blocks - 1)")).alias("block")))
    return ranked.where("block < blocks").select("source", "block", "slot").union(
        short.select("source", "block", F.lit(int(n)) + F.col("block")))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most_repeats: int = 2,
                block_words: int = 4096, seed: int = 17) -> DataFrame:
    """How much of each document a mix of all sources takes.

    ``documents`` has doc_id, source and text.  Returns one row for each of its rows: doc_id,
    size (words), source_size, target (of its source), taken (words, repeats counted), slot (the first
    slot of the mix that holds it; null where none does) and source.  A source's taken words add up
    to its target, rounded.  Reruns agree.  Null and empty texts have size 0 and are not taken; a null source
    is a source.  Rows that repeat are taken one by one.
    """
    draw = F.xxhash64("doc_id", F.lit(seed))
    sizes = materialize(documents.select("doc_id", "source", F.coalesce(word_count(F.col("text")), F.lit(0)).alias("size"))
                        .withColumn("draw", draw), "sizes")
    parts = max(1, sizes.count() // 5_000)
    targets = materialize(source_targets(sizes, weights, share, most_repeats), "targets")
    placed = materialize(running_totals(
        sizes.withColumn("part", F.shiftrightunsigned("draw", 33) * parts / F.lit(float(1 << 31)).cast("double")).withColumn("part", F.floor("part")),
        "source", "part", ["draw", "doc_id", "size"], {"start": F.col("size"), "row": F.lit(1)}), "placed")
    known = targets.withColumnRenamed("source", "of")
    rows = placed.join(known, F.col("source").eqNullSafe(F.col("of"))).drop("of")

    # Every pass over a source lays its line of words behind the last one.
    lap = F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1)))
    laps = (rows.where("size > 0").withColumn("lap", lap).withColumn("from", F.col("start") + F.col("lap") * F.col("source_size"))
            .withColumn("upto", F.least(F.col("from") + F.col("size"), F.round("target").cast("long"))).where("from < upto"))
    pieces = laps.select("source", "row", "from", "upto", F.explode(F.expr(
        f"sequence(from div {block_words}, (upto - 1) div {block_words})")).alias("block"))
    slots = schedule(targets, block_words).withColumnsRenamed({"source": "of", "block": "of_block"})
    words = F.least(F.col("upto"), (F.col("block") + 1) * block_words) - F.greatest(F.col("from"), F.col("block") * block_words)
    taken = (pieces.join(slots, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block")))
             .groupBy("source", "row").agg(F.sum(words).alias("taken"), F.min("slot").alias("slot"))
             .withColumnsRenamed({"source": "of", "row": "of_row"}))
    return rows.join(taken, F.col("source").eqNullSafe(F.col("of")) & (F.col("row") == F.col("of_row")), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "slot", "source")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents at weights 3, 1 and 2 in turn, half as long again as they are."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
