"""Mix document sources to target weights with nested hash thresholds, without sorting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawl.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"
# A document's place is a 60-bit hash, searched 12 bits at a time.
DIGIT_BITS = 12
DIGITS = 5
# A document is placed on its own if it holds more than this share of the words left in its source.
LONG = 1 / 9


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                   most: float = 3.0) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words of each source.

    Sources in code-point order, null last, get ``weights`` in turn and share the size of all
    documents. No target exceeds ``most`` times its source; what that frees goes to the others by
    weight. The windows here run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    pick = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    ranked = totals.withColumn("weight", pick).withColumn(
        "full_at", most * F.col("source_size") / F.col("weight"))
    everything = Window.partitionBy(F.lit(0))
    fuller = everything.orderBy("full_at", F.asc_nulls_last("source")).rowsBetween(
        Window.unboundedPreceding, -1)
    # Words per unit of weight if exactly the sources that fill up earlier are full.
    level = ((F.sum("source_size").over(everything)
              - most * F.coalesce(F.sum("source_size").over(fuller), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))))
    levels = ranked.withColumn("level", level).withColumn("level", F.min(
        F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "level"))
    ).over(everything)["level"])
    return levels.select("source", "source_size", F.least(
        most * F.col("source_size"), F.col("level") * F.col("weight")).alias("target"))


def _digit(number: int) -> Column:
    """The ``number``-th group of bits of a place, the highest first."""
    return F.shiftrightunsigned("place", DIGIT_BITS * (DIGITS - 1 - number)).bitwiseAND(
        F.lit(2**DIGIT_BITS - 1))


def _threshold(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the largest ``below`` such that documents placed below it fit the ``budget``.

    Adds up sizes by source and bucket, finds the bucket in which the budget runs out and looks
    only into that bucket next. Adds ``below`` and the ``rest`` of the budget.
    """
    found = budgets.withColumn("below", F.lit(0).cast("long")).withColumn("rest", F.col("budget"))
    inside = rows
    for number in range(DIGITS):
        buckets = inside.groupBy("source", _digit(number).alias("digit")).agg(
            F.sum("size").alias("size"), F.count("*").alias("n"))
        order = Window.partitionBy("source").orderBy("digit")
        running = buckets.withColumn("upto", F.sum("size").over(order))
        limits = found.withColumnRenamed("source", "own")
        crossing = (running.join(limits, F.col("source").eqNullSafe(F.col("own")))
                    .where(F.col("upto") > F.col("rest")).groupBy("own").agg(
                        F.min(F.struct("digit", (F.col("upto") - F.col("size")).alias("before"), "n"))
                        .alias("at")))
        unit = 2 ** (DIGIT_BITS * (DIGITS - 1 - number))
        last = F.col("at").isNull()
        # Sources whose documents all fit keep their threshold above every place left.
        found = stored(found.join(crossing, F.col("source").eqNullSafe(F.col("own")), "left").select(
            "source", "budget",
            F.when(last & (F.lit(number) == 0), F.lit(2**(DIGIT_BITS * DIGITS)))
            .otherwise(F.col("below") + F.coalesce("at.digit", F.lit(0)) * unit).alias("below"),
            (F.col("rest") - F.coalesce("at.before", F.lit(0))).alias("rest"),
            F.coalesce("at.n", F.lit(0)).alias("n")), "thresholds")
        if found.where("n > 1").isEmpty():
            break
        edge = found.where("n > 1").select(F.col("source").alias("own"), "below")
        inside = rows.join(edge, F.col("source").eqNullSafe(F.col("own"))
                           & (F.shiftrightunsigned("place", DIGIT_BITS * (DIGITS - 1 - number))
                              == F.shiftrightunsigned("below", DIGIT_BITS * (DIGITS - 1 - number)))
                           ).select("source", "size", "place")
        found = found.drop("n")
    return found.select("source", "below", "rest")


def _placed(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``size`` in words and a ``place``, a hash of number and text."""
    return docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "place": F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - DIGIT_BITS * DIGITS)})


def _set_apart(rows: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """Decide on the longest documents of each source, one after the other.

    A document that holds much of its source gets the number of copies closest to the source's own
    ratio with which the others can still reach the target. Adds ``apart``, a map from places to
    copies, and lowers ``size`` and ``target`` to what is left for all others. Every step takes
    at least the share ``LONG`` of a source, so their number grows with the logarithm of its size.
    """
    kind = "map<long,int>"
    state = targets.withColumns({"size": F.col("source_size"), "apart": F.create_map().cast(kind)})
    places = rows.where("size > 0").groupBy("source", "place").agg(F.sum("size").alias("words"))
    while True:
        known = state.select(F.col("source").alias("own"), "apart", "size")
        longest = (places.join(known, F.col("source").eqNullSafe(F.col("own")))
                   .where((F.col("words") > LONG * F.col("size")) & ~F.map_contains_key("apart", F.col("place")))
                   .groupBy("own").agg(F.max(F.struct("words", "place")).alias("long")))
        longest = stored(longest, "longest")
        if longest.isEmpty():
            return state
        words, others = F.col("long.words"), F.col("size") - F.col("long.words")
        needed = F.ceil((F.col("target") - most * others) / words - 1e-9)
        fitting = F.least(F.lit(most), F.floor(F.col("target") / words + 1e-9))
        copies = F.least(fitting, F.greatest(needed, F.round(F.col("target") / F.col("size")))).cast("int")
        state = stored(state.join(longest, F.col("source").eqNullSafe(F.col("own")), "left").select(
            "source", "source_size", "goal",
            F.when(F.col("long").isNull(), F.col("target")).otherwise(F.greatest(F.lit(0.0), F.least(
                F.col("target") - copies * words, most * others.cast("double")))).alias("target"),
            F.coalesce(others, "size").alias("size"),
            F.when(F.col("long").isNull(), F.col("apart")).otherwise(
                F.map_concat("apart", F.create_map("long.place", copies))).cast(kind).alias("apart")), "apart")


def _extra(fills: str) -> Column:
    """Copies that a row gets from the fills of its source."""
    return F.size(F.filter(fills, lambda f: (F.col("place") >= f["start"]) & (F.col("place") < f["below"])
                           & (F.col("size").between(f["least"], f["room"]))))


def _fill(rows: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """Per source, the copies of its longest documents, the ``whole`` copies of all others and ``fills``.

    A fill gives one more copy to the documents in a range of places that are no longer than its
    room. It ends at the first document that is too long for what is left; the next fill goes on
    behind it with shorter ones. After the last place, the documents that still fit get a further
    copy, until none fits or all have ``most``.
    """
    targets = stored(source_targets(rows, weights, most), "targets").withColumn("goal", F.col("target"))
    shares = _set_apart(rows, targets, most)
    smallest = rows.where("size > 0").groupBy(F.col("source").alias("own")).agg(F.min("size").alias("smallest"))
    whole = F.floor(F.coalesce(F.try_divide("target", "size"), F.lit(0.0)) + 1e-12)
    state = stored(shares.join(smallest, F.col("source").eqNullSafe(F.col("own")), "left").select(
        "source", "source_size", "goal", "apart", "smallest", whole.alias("whole"), whole.alias("level"),
        F.greatest(F.lit(0.0), F.col("target") - whole * F.col("size")).alias("budget"),
        F.lit(0).cast("long").alias("start"),
        F.array().cast("array<struct<start:long,below:long,least:int,room:double>>").alias("fills")), "fills")
    while not (going := state.where((F.col("level") < most) & (F.col("budget") >= F.col("smallest")))).isEmpty():
        limits = going.select(F.col("source").alias("own"), "budget", "start", "apart")
        fitting = rows.join(limits, F.col("source").eqNullSafe(F.col("own"))).where(
            (F.col("size") > 0) & (F.col("size") <= F.col("budget")) & (F.col("place") >= F.col("start"))
            & ~F.map_contains_key("apart", F.col("place"))).select("source", "size", "place")
        step = _threshold(fitting, going.select("source", "budget")).select(
            F.col("source").alias("own"), "below", "rest")
        # Texts without words cost nothing; they take part in the first fill only.
        fill = F.struct("start", "below", F.when(F.size("fills") == 0, 0).otherwise(1).alias("least"),
                        F.col("budget").alias("room"))
        ended = F.col("below") >= 2**(DIGIT_BITS * DIGITS)
        state = stored(state.join(step, F.col("source").eqNullSafe(F.col("own")), "left").select(
            "source", "source_size", "goal", "apart", "smallest", "whole",
            (F.col("level") + F.when(ended, 1).otherwise(0)).alias("level"),
            F.coalesce("rest", "budget").alias("budget"),
            F.when(ended, 0).otherwise(F.coalesce(F.col("below") + 1, "start")).alias("start"),
            F.when(F.col("below").isNull(), F.col("fills")).otherwise(
                F.array_append("fills", fill)).alias("fills")), "fills")
    return state.select(F.col("source").alias("own"), "source_size", F.col("goal").alias("target"),
                        "apart", "whole", "fills")


def _copies(rows: DataFrame, state: DataFrame) -> DataFrame:
    return rows.join(state, F.col("source").eqNullSafe(F.col("own"))).withColumn(
        "copies", F.coalesce(F.try_element_at("apart", F.col("place")),
                             F.col("whole") + _extra("fills")).cast("int"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                most: int = 3) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``copies`` (how
    often the mix repeats the document, 0 to ``most``) and ``taken`` words. Every document of a
    source gets the whole copies its target allows; a hash of the row decides who gets more, up to
    thresholds that use up the rest. Documents that hold much of their source are decided on first,
    so that the others can make up for them. Reruns agree. Null and blank texts have size 0 and a
    null source is a source of its own. Rows that repeat number and text share their fate.
    """
    rows = stored(_placed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "text"))
                  .drop("text"), "sizes")
    return _copies(rows, _fill(rows, weights, most)).select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                    most: int = 3) -> DataFrame:
    """The mix itself: every document as often as ``mix_sources`` says, with its own columns."""
    own = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("document"))
    state = _fill(stored(_placed(own).select("source", "size", "place"), "sizes"), weights, most)
    return (_copies(_placed(own), state).where("copies > 0")
            .select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy"))
            .select("document.*"))
