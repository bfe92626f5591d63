"""One name for each location, however its listings write it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from estatelens.functions.text import WS

# In shorter names one letter often tells two places apart.
MISSPELLED_LENGTH = 8
# A misspelling is at most this share of the listings that spell the name right.
MISSPELLED_SHARE = 0.1
# Each step of a chain of misspellings has at least ten times the listings of the last, so 2^5 steps are never reached.
CHAIN_DOUBLINGS = 5


def _halves(length: Column, form: Column) -> Column:
    """The first and the last half of a name that has ``length`` letters, as read from ``form``."""
    head = F.floor(length / 2).cast("int")
    return F.array(F.struct(length.alias("length"), F.lit("head").alias("end"), F.substring(form, F.lit(1), head).alias("part")),
                   F.struct(length.alias("length"), F.lit("tail").alias("end"), F.right(form, length - head).alias("part")))


def misspellings(forms: DataFrame) -> DataFrame:
    """``form`` and ``right``: the most frequent name one letter away, if it has far more ``listings``.

    One edit leaves the first or the last half of the longer name as it was, so only
    names that share a half are compared. Names with different digits are different places.
    """
    size = F.length("form")
    long = forms.where(size >= MISSPELLED_LENGTH)
    stored = long.select(F.col("form").alias("longer"), F.col("listings").alias("longer_listings"), F.inline(_halves(size, F.col("form"))))
    probes = F.flatten(F.array(_halves(size, F.col("form")), _halves(size + 1, F.col("form"))))
    digits = [F.regexp_replace(c, "[^0-9]", "") for c in ("form", "longer")]
    pairs = (long.select("form", "listings", F.inline(probes)).join(stored, ["length", "end", "part"])
             .where((F.col("form") != F.col("longer")) & (digits[0] == digits[1]) & (F.levenshtein("form", "longer", 1) >= 0)))
    shorter, longer = F.struct("listings", "form"), F.struct(F.col("longer_listings").alias("listings"), F.col("longer").alias("form"))
    both = pairs.select(F.inline(F.array(F.struct(shorter.alias("rare"), longer.alias("common")), F.struct(longer.alias("rare"), shorter.alias("common")))))
    return (both.where(F.col("rare.listings") <= MISSPELLED_SHARE * F.col("common.listings"))
            .groupBy(F.col("rare.form").alias("form")).agg(F.max("common").getField("form").alias("right")))


def merge_spellings(listings: DataFrame) -> DataFrame:
    """Each ``location`` as written, the ``name`` it stands for, and the listings of both.

    Spellings that differ in case and white space are one name, and so is a rare
    misspelling by one letter of a long name. The name is written as most of its listings
    write it. A null location stays apart.
    """
    written = listings.groupBy("location").agg(F.count("*").alias("listings"))
    written = written.withColumn("form", F.regexp_replace(F.lower("location"), WS, "")).checkpoint()
    forms = written.where("form is not null").groupBy("form").agg(F.sum("listings").alias("listings"))
    links = misspellings(forms).checkpoint()
    for _ in range(CHAIN_DOUBLINGS):
        onward = links.select(F.col("form").alias("right"), F.col("right").alias("further"))
        links = links.join(onward, "right", "left").select("form", F.coalesce("further", "right").alias("right"))
    merged = written.join(links, "form", "left").withColumn("right", F.coalesce("right", "form"))
    group = Window.partitionBy("right")  # the ways to write one name
    most = F.max_by("location", F.struct(F.col("form") == F.col("right"), "listings", "location")).over(group)
    return merged.select("location", most.alias("name"), "listings", F.sum("listings").over(group).alias("name_listings"))
