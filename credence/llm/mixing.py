"""Mix sources to target weights without repeating any source too often.

Sources share the wanted number of words by weight.  A source that would be
repeated more than ``max_epochs`` times is held at that many, and what it cannot
take is shared again among the others by weight, until no source is above its
limit.  Documents are then repeated whole times, and once more in a seeded order
wherever they still fit, until no other document fits into what is left of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credence.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3.0
ROWS_PER_BIN = 4096


def word_count(text: Column) -> Column:
    """Number of runs of anything but white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _ranked(sources: DataFrame) -> DataFrame:
    """``sources`` with its 0-based position by code point, null last.

    The names are dealt out by their first characters and numbered within each
    group; the groups' own offsets come from their counts.
    """
    initial = F.substring(F.col("source").cast("binary"), 1, 2)
    grouped = sources.withColumn("initial", F.coalesce(F.hex(initial), F.lit("~")))
    counts = grouped.groupBy("initial").count()
    before = Window.orderBy("initial").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("initial", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("initial").orderBy(F.col("source").cast("binary").asc_nulls_last())
    return (grouped.join(offsets, "initial")
            .withColumn("position", F.col("offset") + F.row_number().over(within) - 1).drop("initial", "offset"))


def water_fill(sources: DataFrame, total: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to rows of (source_size, weight): min(limit, level * weight), summing to ``total``.

    The level rises until no source is above ``max_epochs`` times its size.  Each
    round is one small aggregate over the sources; a source that reached its limit
    never leaves it, so the rounds end.  When even all the limits together are
    below ``total``, every source gets its limit.
    """
    limit, level = max_epochs * F.col("source_size"), 0.0
    while True:
        full = limit <= level * F.col("weight")
        row = sources.agg(F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)).alias("held"),
                          F.sum(F.when(~full, F.col("weight"))).cast("double").alias("weight")).first()
        if not row.weight:
            break
        risen = (total - row.held) / row.weight
        if risen <= level:
            break
        level = risen
    return sources.withColumn("target", F.least(limit, level * F.col("weight")).cast("double"))


def _bin(order: Column, bins: int) -> Column:
    return F.floor((order / 2.0**64 + 0.5) * bins)


def _first_fit(documents: Column, left: Column) -> Column:
    """Take sorted documents (order, size) wherever they fit into what is ``left``: what is left then, and the limits on the way."""
    limit = lambda since, left: F.struct(since.alias("since"), left.cast("double").alias("left"))

    def step(now: Column, document: Column) -> Column:
        fits = document["size"] <= now["left"]
        stops = ~fits & (document["size"] <= now["limit"])
        return F.struct(
            F.when(fits, now["left"] - document["size"]).otherwise(now["left"]).alias("left"),
            F.when(stops, now["left"]).otherwise(now["limit"]).alias("limit"),
            F.when(stops, F.array_append(now["limits"], limit(document["order"], now["left"]))).otherwise(now["limits"]).alias("limits"))

    start = F.struct(left.alias("left"), left.alias("limit"), F.array().cast("array<struct<since:bigint,left:double>>").alias("limits"))
    after = F.element_at(documents, -1)["order"] + 1
    return F.aggregate(documents, start, step, lambda end: F.struct(
        end["left"].alias("left"), F.array_append(end["limits"], limit(after, end["left"])).alias("limits")))


def _next_bin(units: DataFrame, state: DataFrame, bins: int) -> DataFrame:
    """Go on to the next bin in which some document no longer fits; sources without one have taken all that fits.

    Sums by bin show where that is; only that bin is then gone through document by document.
    """
    fits = (units.withColumn("bin", _bin(F.col("order"), bins)).join(state, F.col("source").eqNullSafe(F.col("of")))
            .where((F.col("bin") > F.col("done")) & (F.col("size") > 0) & (F.col("size") <= F.col("left"))))
    up_to = Window.partitionBy("of").orderBy("bin")
    reached = (fits.groupBy("of", "bin", "left").agg(F.sum("size").alias("words"))
               .withColumn("before", F.sum("words").over(up_to) - F.col("words")))
    full = (reached.where((F.col("before") <= F.col("left")) & (F.col("before") + F.col("words") > F.col("left")))
            .select(F.col("of").alias("to"), F.col("bin").alias("in"), (F.col("left") - F.col("before")).alias("rest")))
    rows = fits.join(full, F.col("of").eqNullSafe(F.col("to")) & (F.col("bin") == F.col("in")))
    listed = rows.groupBy("of", "bin", "rest").agg(F.array_sort(F.collect_list(F.struct("order", "size"))).alias("documents"))
    return listed.select("of", F.col("bin").alias("done"), _first_fit(F.col("documents"), F.col("rest")).alias("end")).select("of", "done", "end.*")


def _source_plan(sized: DataFrame, weights: Column | None, total_share: float, max_epochs: float,
                 seed: int) -> tuple[DataFrame, DataFrame]:
    """One row per source: its size, target, whole repetitions and ``limits``; and the words of doc_ids that rows share.

    From the place ``since`` in the seeded order on, only documents of at most ``left`` words are taken once more.
    """
    weights = F.pmod(F.col("position"), F.lit(3)) + 1 if weights is None else weights
    units = materialize(sized.groupBy("source", _order(seed).alias("order")).agg(F.sum("size").alias("size"), F.count("*").alias("n")))
    sources = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum("n").alias("n"))
    sources = materialize(_ranked(sources).withColumn("weight", weights.cast("double")))
    total = sources.agg(F.sum("source_size"), F.sum("n")).first()
    filled = water_fill(sources, total_share * (total[0] or 0), max_epochs)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = materialize(filled.withColumn("whole", F.floor(share + 1e-12))
                          .withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size")))
    bins = max(1, (total[1] or 0) // ROWS_PER_BIN)
    start = F.array(F.struct(F.lit(-2**63).cast("long").alias("since"), F.col("extra").alias("left")))
    state = materialize(targets.where("extra > 1e-6 * source_size").select(
        F.col("source").alias("of"), F.lit(-1).cast("long").alias("done"), F.col("extra").alias("left"), start.alias("limits")))
    steps = state
    while not state.isEmpty():
        state = materialize(_next_bin(units, state, bins))
        steps = steps.unionByName(state)
    limits = steps.groupBy(F.col("of").alias("to")).agg(F.flatten(F.collect_list("limits")).alias("limits"))
    plan = materialize(targets.join(limits, F.col("source").eqNullSafe(F.col("to")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "whole", F.try_divide("extra", "source_size").alias("share"), "limits"))
    shared = materialize(units.where("n > 1").select(F.col("source").alias("within"), F.col("order").alias("at"), F.col("size").alias("together")))
    return plan, shared


def _with_copies(rows: DataFrame, plan: DataFrame, shared: DataFrame, seed: int) -> DataFrame:
    """Add the plan's columns and ``copies`` to rows of (doc_id, source, size); the plan has one small row per source."""
    rows = rows.withColumn("order", _order(seed))
    rows = rows.join(shared, F.col("source").eqNullSafe(F.col("within")) & (F.col("order") == F.col("at")), "left")
    size = F.coalesce("together", "size")
    too_long = F.exists("limits", lambda limit: (F.col("order") >= limit.since) & (size > limit.left))
    # Empty texts always fit, so they are taken by the share that is wanted of their source.
    chosen = F.when(size > 0, ~too_long).otherwise(F.col("limits").isNotNull() & (F.col("order") / 2.0**64 + 0.5 < F.col("share")))
    once_more = F.coalesce(chosen, F.lit(False)).cast("int")
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", (F.col("whole") + once_more).cast("int")))


def _order(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def _sized(documents: DataFrame) -> DataFrame:
    return materialize(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def mixing_plan(documents: DataFrame, weights: Column | None = None, total_share: float = 1.0,
                max_epochs: float = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """How often each document enters the mix.

    Returns one row per document: doc_id, source, size (words), source_size,
    target (words wanted of its source) and copies.  ``weights`` is a column of
    ``position``, the source's 0-based place by name (null last); by default the
    sources weigh 1, 2, 3, 1, 2, 3 and so on.  ``total_share`` is the size of the
    mix as a share of all words.  Null and empty texts have no words; they take
    part like any other document but count nothing.  Rows of one source that
    repeat a doc_id are taken equally often.  An empty table gives an empty plan.
    """
    sized = _sized(documents)
    plan, shared = _source_plan(sized, weights, total_share, max_epochs, seed)
    return _with_copies(sized, plan, shared, seed).select(
        "doc_id", "source", "size", "source_size", "target", "copies")


def mix_documents(documents: DataFrame, weights: Column | None = None, total_share: float = 1.0,
                  max_epochs: float = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """``documents``, all columns, with every row as often as ``mixing_plan`` takes it; some not at all."""
    plan, shared = _source_plan(_sized(documents), weights, total_share, max_epochs, seed)
    rows = documents.select(F.struct("*").alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    return (_with_copies(rows, plan, shared, seed).where("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))
