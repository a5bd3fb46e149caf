"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the expected number of its copies in the mix. Of all
rates with which a source reaches its target in words, the ones closest in
entropy to taking every document once are exponentials of the document's size.
Newton iterations over the sizes of all sources find the exponents; rates are
then rounded to whole copies so that each source's total meets its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import free_name, read_table, row_key, set_aside, word_count, written
from sensorlake.operators.windows import global_rank

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
NEWTON_STEPS = 40
TOLERANCE = 1e-4
# Rounding: passes over the documents, and the steps of the priority at which a source's total is cut.
FILL_PASSES = 5
STEPS = 1 << 16


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source its ``source_size``, ``documents`` and ``target``, from rows of (source, size, n).

    Sources in code-point order, null last, weigh 1, 2, 3 and so on again. A
    target stops at three times the source's size; the excess is shared anew by
    weight among the others until none is above.
    """
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("documents"))
    ranked = written(global_rank(sources, [("source", True)]), "sources")
    weight = F.get(F.array(*map(F.lit, WEIGHTS)), ((F.col("rank") - 1) % len(WEIGHTS)).cast("int"))
    ranked = ranked.withColumns({"weight": weight, "most": MOST_COPIES * F.col("source_size")})
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0  # words for each unit of weight
    while True:
        full = F.col("most") <= F.lit(level) * F.col("weight")
        taken, weights = ranked.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        risen = (total - (taken or 0)) / weights if weights else level
        if risen <= level:
            break
        level = risen
    return ranked.select("source", "source_size", "documents",
                         F.least(F.col("most").cast("double"), F.lit(level) * F.col("weight")).alias("target"))


def _rate(tilt: Column, size: Column) -> Column:
    return F.least(F.lit(float(MOST_COPIES)), F.exp(F.least(tilt * size, F.lit(2.0))))


def tilts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``tilt``, the exponent per word of each source.

    The words taken rise with the exponent, so a Newton step that leaves the
    bracket known so far is replaced by its middle.
    """
    mean = F.greatest(F.col("source_size") / F.col("documents"), F.lit(1.0))
    state = targets.withColumns({"low": -400.0 / mean, "high": F.lit(2.0), "tilt": F.log(F.greatest(
        F.col("target"), F.lit(1e-9)) / F.greatest("source_size", F.lit(1))) / mean})
    # Decimals add up to the same sum in any order, so that reruns take the same steps.
    exact = lambda x: F.sum(x.cast("decimal(38,6)")).cast("double")
    for _ in range(NEWTON_STEPS):
        size, rate = F.col("size"), _rate(F.col("tilt"), F.col("size"))
        words = F.col("n") * size * rate
        sums = sizes.withColumnRenamed("source", "of").join(state, F.col("of").eqNullSafe(F.col("source"))).groupBy("source").agg(
            exact(words).alias("words"), exact(F.when(rate < MOST_COPIES, words * size).otherwise(0.0)).alias("slope"))
        sums = sums.withColumnRenamed("source", "of")
        gap = F.col("words") - F.col("target")
        low, high = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")), F.when(gap >= 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.when(F.col("slope") > 0, F.col("tilt") - F.log(F.greatest("words", F.lit(1e-9)) / F.greatest("target", F.lit(1e-9)))
                        * F.col("words") / F.col("slope"))
        state = written(state.join(sums, F.col("of").eqNullSafe(F.col("source"))).withColumns(
            {"off": F.abs(gap) / F.greatest("target", F.lit(1.0)), "low": low, "high": high, "next": newton}).select(
            *targets.columns, "low", "high", "off", F.col("tilt").alias("at"),
            F.when((F.col("next") > F.col("low")) & (F.col("next") < F.col("high")), F.col("next"))
            .otherwise((F.col("low") + F.col("high")) / 2).alias("tilt")), "tilts")
        if (state.agg(F.max("off")).first()[0] or 0) < TOLERANCE:
            break
    return state.select(*targets.columns, F.col("at").alias("tilt"))


def _step(rate: Column, key: Column, turn: Column) -> Column:
    """A document's place in the order of a pass, 0 to STEPS.

    The first pass goes by chance over the rate's remainder, so that a
    document's odds follow its rate; later ones go by chance alone.
    """
    chance = (F.shiftrightunsigned(F.xxhash64(key, turn), 11) + F.lit(1)) / F.lit(float(1 << 53))
    first = chance / F.greatest(rate - F.floor(rate), F.lit(1e-12))
    return F.floor(F.when(turn == 0, first / (first + 1)).otherwise(chance) * STEPS).cast("int")


def copies(docs: DataFrame, source: str = "source", size: str = "size", row: str = "row") -> DataFrame:
    """Add ``copies``, ``source_size`` and ``target``; ``row`` holds a key of each document.

    Rates are rounded down; one more copy goes to documents in the order of
    chance over remainder, as long as the source stays below its target. Later
    passes fill what is left with documents that fit. In the end a source takes
    one document that exceeds its target, if that brings it nearer. Rows with equal keys get
    equal copies. Columns of ``docs`` with the added names are replaced. The decision depends on content only, so reruns agree.
    Documents without words are taken once and don't count.
    """
    sized = written(docs.select(F.col(source).alias("source"), F.col(size).alias("size"), F.col(row).alias("row")), "sizes")
    histogram = written(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "histogram")
    plan = tilts(histogram, source_targets(histogram)).withColumn("cuts", F.array().cast("array<struct<room:double,step:int>>"))

    def taken(words: Column, key: Column, tilt: Column, cuts: Column) -> Column:
        """Copies after the passes whose cuts are known."""
        rate = _rate(tilt, words)
        return F.aggregate(cuts, F.struct(F.floor(rate).cast("int").alias("copies"), F.lit(0).alias("turn")),
                           lambda s, cut: F.struct(
                               (s["copies"] + F.when((s["copies"] < MOST_COPIES) & (words <= cut["room"])
                                                     & (_step(rate, key, s["turn"]) < cut["step"]), 1).otherwise(0)).alias("copies"),
                               (s["turn"] + 1).alias("turn")),
                           lambda s: s["copies"])

    def addable(most: float) -> DataFrame:
        """Documents of which one more copy may be taken, of at most ``most`` times the ``room`` left in their source."""
        of = sized.withColumnRenamed("source", "of").join(plan, F.col("of").eqNullSafe(F.col("source")))
        of = of.withColumn("copies", taken(F.col("size"), F.col("row"), F.col("tilt"), F.col("cuts")))
        rooms = of.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("room"))
        rooms = written(rooms, "rooms").withColumnRenamed("source", "to")
        return of.join(rooms, F.col("source").eqNullSafe(F.col("to"))).where(
            (F.col("copies") < MOST_COPIES) & (F.col("size") <= most * F.col("room")) & (F.col("size") > 0))

    for turn in range(FILL_PASSES):
        open_ = addable(1)
        step = _step(_rate(F.col("tilt"), F.col("size")), F.col("row"), F.lit(turn))
        sums = open_.groupBy("source", "room", step.alias("step")).agg(F.sum("size").alias("words"))
        cuts = cut_steps(sums)
        plan = written(plan.join(cuts, F.col("source").eqNullSafe(F.col("cut_of")), "left").withColumn(
            "cuts", F.concat("cuts", F.array(F.struct(F.coalesce("room", F.lit(-1.0)).alias("room"), F.coalesce("cut", F.lit(0)).alias("step")))))
            .select(*plan.columns), "plan")
    last = addable(2).groupBy("source", "room", "row").agg(F.sum("size").alias("words")).where(F.col("words") < 2 * F.col("room"))
    last = last.groupBy(F.col("source").alias("to")).agg(F.min_by("row", F.struct(F.abs(F.col("room") - F.col("words")), "row")).alias("last"))
    plan = written(plan.join(last, F.col("source").eqNullSafe(F.col("to")), "left").drop("to"), "plan")
    p = free_name(docs, "plan")
    joined = docs.join(plan.select(F.struct(*plan.columns).alias(p)), F.col(source).eqNullSafe(F.col(f"{p}.source")), "left")
    found = taken(F.col(size), F.col(row), F.col(f"{p}.tilt"), F.col(f"{p}.cuts")) + F.coalesce(F.col(row) == F.col(f"{p}.last"), F.lit(False)).cast("int")
    return joined.withColumns({"copies": F.when(F.col(size) == 0, F.lit(1)).otherwise(found),
                               "source_size": F.col(f"{p}.source_size"), "target": F.col(f"{p}.target")}).drop(p)


def cut_steps(sums: DataFrame) -> DataFrame:
    """Per source the first step at which the running total of words exceeds the room: all steps below it fit."""
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, 0))
    return sums.withColumn("so_far", so_far).groupBy(F.col("source").alias("cut_of")).agg(
        F.first("room").alias("room"),
        F.coalesce(F.min(F.when(F.col("so_far") > F.col("room"), F.col("step"))), F.lit(STEPS + 1)).cast("int").alias("cut"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), row_key(F.col("doc_id"), F.col("text")).alias("row"))
    return copies(written(docs, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as many times as it is taken."""
    docs, now = set_aside(docs, "copies", "source_size", "target")
    size, row, n = (free_name(docs, c) for c in ("words", "row", "nth"))
    sized = docs.withColumns({size: word_count(F.col("text")), row: row_key(F.col("doc_id"), F.col("text"))})
    mixed = copies(sized, "source", size, row).where("copies > 0")
    return mixed.withColumn(n, F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*[F.col(name).alias(c) for c, name in now.items()])
