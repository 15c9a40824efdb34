"""Mix sources to target weights by entropy balancing, with whole copies of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabspark.llm.common import ROW, WORD, keyed, save

MAX_COPIES = 3
NEWTON_STEPS = 60
BANDS_PER_OCTAVE = 16   # size bands in which documents count as equally long
BUCKETS = 256           # parts in which a band's documents are numbered


def source_targets(totals: DataFrame) -> DataFrame:
    """Add ``target``, the words each source shall give, to ``totals`` (``source``, ``source_size``).

    Sources in order of code points, null last, weigh 1, 2, 3, repeating, and
    share all words. A source gives at most ``MAX_COPIES`` times its words.
    What it can't give is shared by the others by weight, so every source below
    that limit gives the same number of words per unit of weight: the largest
    ``level`` at which the sources that are exhausted first leave the rest.
    The table has one row per source and is ordered as a whole.
    """
    limit = F.col("source_size") * MAX_COPIES
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_first())
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        totals.withColumn("weight", ((F.row_number().over(in_order) - 1) % 3 + 1).cast("double"))
        .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(after))
        .withColumn("target", F.least(F.max("level").over(everything) * F.col("weight"), limit.cast("double")))
        .drop("weight", "level")
    )


def rate(tilt: Column, band: Column) -> Column:
    """How often each document of ``band`` shall be taken: exponential in its size, up to ``MAX_COPIES``."""
    return F.least(F.lit(float(MAX_COPIES)), F.exp(tilt * band["words"] / band["n"]))


def tilt(bands: Column, size: Column, target: Column) -> Column:
    """The multiplier of a source's token constraint, by Newton's method.

    The mix stays as close to the corpus as it can: among document rates that give ``target`` of the
    source's ``size`` words, the wanted ones depart least, in relative entropy, from taking each document once. They are
    ``exp(tilt * words of the document)``, where ``tilt`` minimises a convex dual. Its slope is the words that
    these rates give less ``target``. The constraints of different sources share no document, so every
    source takes its own steps, and ``bands`` of nearly equal documents are all that they need.
    A step that leaves the interval known to hold the answer is replaced by its middle.
    """
    shortest = F.array_min(F.transform(bands, lambda b: b["words"] / b["n"]))
    low, high = F.least(F.lit(0.0), F.log(target / size)) / shortest, F.log(F.lit(float(MAX_COPIES))) / shortest

    def state(low: Column, high: Column, at: Column) -> Column:
        return F.struct(low.alias("low"), high.alias("high"), at.alias("at"))

    def add(sums: Column, band: Column, at: Column) -> Column:
        words = band["words"] * rate(at, band)
        bend = F.when(rate(at, band) < MAX_COPIES, words * band["words"] / band["n"]).otherwise(0.0)
        return F.struct((sums["slope"] + words).alias("slope"), (sums["bend"] + bend).alias("bend"))

    def step(s: Column, _: Column) -> Column:
        sums = F.aggregate(bands, F.struct((-target).alias("slope"), F.lit(0.0).alias("bend")), lambda sums, band: add(sums, band, s["at"]))

        def move(sums: Column) -> Column:
            low, high = F.when(sums["slope"] > 0, s["low"]).otherwise(s["at"]), F.when(sums["slope"] > 0, s["at"]).otherwise(s["high"])
            newton = s["at"] - F.try_divide(sums["slope"], sums["bend"])
            return state(low, high, F.when((newton >= low) & (newton <= high), newton).otherwise((low + high) / 2))

        return F.transform(F.array(sums), move)[0]      # computes the sums once

    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), state(low, high, F.lit(0.0)), step)["at"]


def size_band(size: Column) -> Column:
    """Sizes of up to a few words alone, larger ones in bands of nearly equal size."""
    return F.floor(F.log2(size.cast("double")) * BANDS_PER_OCTAVE).cast("int")


def document_copies(docs: DataFrame, *others: str) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` and ``copies``, and the columns ``others`` of ``docs``.
    A document's rate depends on its source and size (:func:`tilt`) and is rounded to whole copies, none above ``MAX_COPIES``. Bands of long
    documents are rounded first, and each band passes what it misses on to the
    next, so that short documents settle a source's total. The same rows always
    give the same copies. Rows whose text is null or has no word are taken once, as they cost nothing.
    Rows of equal ``doc_id`` are documents of their own, though repeated rows may
    trade copies. An empty table gives no rows; other columns are ignored.
    """
    rows = save(docs.select(
        *others, F.col("doc_id").cast("long"), F.col("source").cast("string"),
        F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).withColumn("band", size_band(F.col("size"))).withColumn("bucket", F.pmod(F.xxhash64("doc_id", "size"), F.lit(BUCKETS)).cast("int")))

    cells = save(rows.groupBy("source", "band", "bucket").agg(F.count("*").alias("n"), F.sum("size").alias("words")))
    bands = cells.groupBy("source", "band").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    totals = save(source_targets(bands.groupBy("source").agg(F.sum("words").alias("source_size"))))

    # A source has few bands: their number grows with the logarithm of the longest text.
    listed = bands.where("band is not null").groupBy("source").agg(F.sort_array(F.collect_list(F.struct("band", "n", "words")), asc=False).alias("bands"))
    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<struct<band:int,band_n:bigint,band_copies:bigint>>").alias("done"))

    def settle(state: Column, band: Column) -> Column:
        due = state["owed"] + rate(F.col("tilt"), band) * band["words"]
        mean = band["words"] / band["n"]
        copies = F.greatest(F.lit(0), F.least(F.round(due / mean).cast("long"), band["n"] * MAX_COPIES)).cast("long")
        return F.struct(
            (due - copies * mean).alias("owed"),
            F.concat(state["done"], F.array(F.struct(band["band"].alias("band"), band["n"].alias("band_n"), copies.alias("band_copies")))).alias("done"))

    same_source = listed["source"].eqNullSafe(totals["source"])
    tilted = save(listed.join(totals, same_source).select(listed["source"], "bands", tilt(F.col("bands"), F.col("source_size"), F.col("target")).alias("tilt")))
    settled = tilted.select("source", F.inline(F.aggregate("bands", start, settle)["done"]))

    # Number the documents of a band across its buckets, and spread the copies evenly over the numbers.
    earlier = Window.partitionBy("source", "band").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    plan = offsets.alias("o").join(settled.alias("s"), F.expr("o.source <=> s.source and o.band <=> s.band"), "left").join(
        totals.alias("t"), F.expr("o.source <=> t.source")).select("o.source", "o.band", "o.bucket", "offset", "band_n", "band_copies", "source_size", "target")
    plan = save(plan)
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("source", "band", "bucket").orderBy("size", "doc_id", *others)))
    number = F.col("offset") + F.col("rank")
    copies = F.floor(number * F.col("band_copies") / F.col("band_n")) - F.floor((number - 1) * F.col("band_copies") / F.col("band_n"))
    return ranked.alias("r").join(plan.alias("p"), F.expr("r.source <=> p.source and r.band <=> p.band and r.bucket = p.bucket")).select(
        "doc_id", "size", "source_size", "target", F.coalesce(copies, F.lit(1)).cast("int").alias("copies"), *others)


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as :func:`document_copies` says."""
    rows = keyed(docs)
    found = document_copies(rows, ROW).where("copies <> 1").select(F.col(ROW).alias("key"), "copies")
    row = F.struct(*(F.col(f"d.`{name}`") for name in docs.columns))
    return (
        rows.alias("d").join(found.alias("f"), F.expr(f"d.{ROW} = f.key"), "left")
        .select(F.explode(F.array_repeat(row, F.coalesce("f.copies", F.lit(1)))).alias("row")).select("row.*")
    )
