"""Animal records: name cleanup, drifting JSON metadata and class profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import StringType, StructField, StructType

from tabspark.functions.text import alnum_only, name_key
from tabspark.session import shared_root
from tabspark.sources.json_text import parse_as_written

# Canonical metadata fields and the document keys that may carry each, in
# priority order: the first non-null value wins.
METADATA_ALIASES = {
    "animal_name": ["animal_name"],
    "habitat_type": ["habitat", "habitats"],
    "conservation_type": ["conservation_status", "conservation", "status"],
    "diet": ["diet", "diet_type"],
}
CANONICAL_FIELDS = ["animal_name", "habitat_type", "conservation_type", "diet"]

# The 0/1 trait columns of an animal record, in table order.
TRAITS = [
    "hair", "feathers", "eggs", "milk", "airborne", "aquatic", "predator", "toothed",
    "backbone", "breathes", "venomous", "fins", "tail", "domestic", "catsize",
]

SCORE_TOLERANCE = 1e-9  # difference of log scores below which classes tie


def normalize_names(animals: DataFrame, col: str = "animalname") -> DataFrame:
    """Reduce ``col`` to ASCII letters and digits; every other column is unchanged."""
    return animals.withColumn(col, alnum_only(F.col(col)))


def is_json_object(doc: F.Column) -> F.Column:
    """True when the whole of ``doc`` is one JSON object.

    Spark's parser stops after the first value. Inside an array, text after the
    object is an error or another element.
    """
    parsed = F.from_json(F.concat(F.lit("["), doc, F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(parsed) == 1) & parsed[0].isNotNull(), F.lit(False))


def canonicalize(metadata: DataFrame, doc: str = "doc", aliases=None) -> DataFrame:
    """Canonical fields from JSON documents whose keys drift.

    A key that is absent or holds JSON null counts as missing; other values stay as
    written. Rows whose document is not a JSON object are dropped (see :func:`invalid_documents`).
    """
    aliases = aliases or METADATA_ALIASES
    keys = sorted({k for names in aliases.values() for k in names})
    valid = metadata.where(is_json_object(F.col(doc)))
    parsed = parse_as_written(valid, doc, StructType([StructField(k, StringType()) for k in keys]))
    fields = [F.coalesce(*[F.col(doc)[k] for k in names]).alias(target)
              for target, names in aliases.items()]
    others = [c for c in metadata.columns if c != doc]
    return parsed.select(*others, *fields)


def invalid_documents(metadata: DataFrame, doc: str = "doc") -> DataFrame:
    """Rows whose document is not a JSON object, for quarantine."""
    return metadata.where(~is_json_object(F.col(doc)))


def key_inventory(metadata: DataFrame, doc: str = "doc") -> DataFrame:
    """JSON objects containing each top-level key (JSON null values included)."""
    keys = metadata.where(is_json_object(F.col(doc))).select(F.explode(F.array_distinct(F.json_object_keys(F.col(doc)))).alias("key_name"))
    return keys.groupBy("key_name").agg(F.count(F.lit(1)).alias("n_records"))


def profiles(animals: DataFrame, classes: DataFrame, canonical: DataFrame) -> DataFrame:
    """One profile per animal row: name key, class name and canonical metadata.

    Metadata joins on the name key (ASCII letters and digits, lower-cased);
    among several records for a key the smallest record_id wins, reduced per
    key before the join so that a popular name never multiplies rows.
    """
    meta = (canonical.withColumn("name_key", name_key(F.col("animal_name")))
            .where(F.col("name_key") != "")
            .groupBy("name_key")
            .agg(F.min(F.struct("record_id", "habitat_type", "diet", "conservation_type")).alias("_m"))
            .select("name_key", "_m.habitat_type", "_m.diet", "_m.conservation_type"))
    names = classes.select(F.col("class_number").alias("class_type"),
                           F.col("class_type").alias("class_name"))
    return (animals.select("animalname", name_key(F.col("animalname")).alias("name_key"), "class_type")
            .join(names, "class_type", "left")
            .join(meta, "name_key", "left")
            .select("animalname", "name_key", "class_type", "class_name", "habitat_type", "diet",
                    "conservation_type"))


def trait_shares(animals: DataFrame, classes: DataFrame, traits=None) -> DataFrame:
    """Per (class_type, trait): class name, animals in the class, share having the trait.

    One aggregation per class computes every trait's mean, then the row is
    unpivoted to one row per trait.
    """
    traits = traits or TRAITS
    per_class = animals.where(F.col("class_type").isNotNull()).groupBy("class_type").agg(
        F.count(F.lit(1)).alias("n_animals"),
        *[F.avg(F.col(t).cast("double")).alias(t) for t in traits],
    )
    long = per_class.unpivot(["class_type", "n_animals"], traits, "trait", "share")
    names = classes.select(F.col("class_number").alias("class_type"),
                           F.col("class_type").alias("class_name"))
    return (long.join(names, "class_type", "left")
            .select("class_type", "class_name", "trait", "n_animals", "share"))


def field_profile(fields: DataFrame) -> DataFrame:
    """Per ``source`` and ``field``: the source's records, those with a value, and the different values.

    ``fields`` has one row per record and field, with its text as ``value``, and one
    per record whose ``field`` is NULL. Empty text is no value.
    """
    value = F.when(F.col("value") != "", F.col("value"))
    counts = fields.groupBy("source", "field", value.alias("value")).agg(F.count("*").alias("n"))
    profile = counts.groupBy("source", "field").agg(
        F.sum("n").alias("_n"), F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("n_filled"), F.count("value").alias("n_distinct"))
    records = F.max(F.when(F.col("field").isNull(), F.col("_n"))).over(Window.partitionBy("source"))
    return (profile.withColumn("n_records", F.coalesce(records, F.lit(0))).where(F.col("field").isNotNull())
            .select("source", "field", "n_records", "n_filled", "n_distinct"))


def class_review(animals: DataFrame, classes: DataFrame, traits=None) -> DataFrame:
    """Animals whose class is unknown or not the one that their traits make most likely.

    Each class scores its share of the animals of known class, times (m + 1) / (n + k) for every
    trait of the animal: m of the class's n animals with that trait recorded have the animal's value, and
    the trait has k values in all. ``confidence`` is the best score's share of all scores. Of equal
    scores, within one part in a billion, the smallest class number wins.

    Scores are computed once for each combination of traits, however many animals share it.
    """
    traits = traits or [*TRAITS, "legs"]
    names = classes.select(F.col("class_number").alias("class"), F.col("class_type").alias("class_name"))
    # The text tells missing values from others and can be a join key.
    rows = animals.select("animalname", "class_type", F.to_json(F.struct(*traits)).alias("profile"), *traits)
    shared_root(animals.sparkSession)
    counts = rows.groupBy("profile", *traits, "class_type").agg(F.count("*").alias("n")).checkpoint()
    values = [F.struct(F.lit(t).alias("trait"), F.col(t).alias("value")) for t in traits]
    recorded = counts.select("class_type", "n", F.inline(F.array(*values))).groupBy("trait", "value", F.col("class_type").alias("class")).agg(F.sum("n").alias("m"))

    known = recorded.join(names.select("class"), "class")
    sizes = known.groupBy("trait", "class").agg(F.sum(F.when(F.col("value").isNotNull(), F.col("m")).otherwise(0)).alias("n"))
    options = recorded.where(F.col("value").isNotNull()).select("trait", "value").distinct()
    numbers = options.groupBy("trait").agg(F.count("*").alias("k"))
    factor = F.log((F.coalesce("m", F.lit(0)) + 1) / (F.col("n") + F.col("k")))
    factors = options.join(numbers, "trait").join(sizes, "trait").join(known, ["trait", "value", "class"], "left").select("trait", "value", "class", factor.alias("factor"))
    # A class's share of the known animals enters as the factor of a trait that all animals have.
    shares = counts.join(names, F.col("class_type") == F.col("class")).groupBy("class").agg(F.sum("n").alias("n"))
    everything = Window.partitionBy()
    factors = factors.unionByName(shares.select(F.lit("").alias("trait"), F.lit(0).alias("value"), "class", F.log(F.col("n") / F.sum("n").over(everything)).alias("factor")))

    profiles = counts.select("profile", *traits).distinct().select("profile", F.inline(F.array(
        F.struct(F.lit("").alias("trait"), F.lit(0).alias("value")), *values)))
    scores = profiles.join(factors, ["trait", "value"]).groupBy("profile", "class").agg(F.sum("factor").alias("score"))
    best = F.col("scores")[0]["score"]
    ranked = scores.groupBy("profile").agg(F.sort_array(F.collect_list(F.struct("score", "class")), asc=False).alias("scores"))
    tied = F.filter("scores", lambda s: s["score"] >= best - SCORE_TOLERANCE)
    total = F.aggregate("scores", F.lit(0.0), lambda t, s: t + F.exp(s["score"] - best))
    likely = F.array_sort(F.transform(tied, lambda s: F.struct(s["class"].alias("class"), s["score"].alias("score"))))[0]
    verdicts = ranked.select("profile", likely["class"].alias("class"), (F.exp(likely["score"] - best) / total).alias("confidence")).join(names, "class")
    return rows.join(verdicts, "profile").where(~F.col("class_type").eqNullSafe(F.col("class"))).select(
        "animalname", "class_type", F.col("class").alias("likely_class"), F.col("class_name").alias("likely_class_name"), "confidence")
