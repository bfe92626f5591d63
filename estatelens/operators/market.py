"""Market statistics over the clean listings table.

All functions take the clean listings DataFrame and return a small result
DataFrame. Groups compare exactly (case and accents matter) and ties in
rankings go to the key in ascending binary order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions import text as TX
from estatelens.operators.quantiles import approx_quantiles, exact_quantiles
from estatelens.operators.ranking import top_ranked, vocabulary


def _total_rows(df: DataFrame):
    """Row count as a scalar subquery, evaluated once inside the plan."""
    return df.select(F.count(F.lit(1))).scalar()


def median_by_location(clean: DataFrame, measure: str, out_col: str, k: int | None = 15) -> DataFrame:
    """Top-k locations by the exact median of ``measure`` (mean of the two
    middle values for an even count), with their listing counts."""
    med = exact_quantiles(clean, ["location"], measure, [0.5], [out_col])
    ranked = top_ranked(med.withColumnRenamed("n", "listings"),
                        [F.desc(out_col), F.asc("location")], k)
    return ranked.select("rank", "location", out_col, "listings")


def median_price_by_location(clean: DataFrame, k: int | None = 15) -> DataFrame:
    return median_by_location(clean, "price_millions", "median_price_millions", k)


def median_price_per_sqm_by_location(clean: DataFrame, k: int | None = 15) -> DataFrame:
    return median_by_location(clean, "price_per_sqm", "median_price_per_sqm", k)


def approx_median_price_by_location(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median price per location from a mergeable sketch: memory per group is
    bounded however large the group, and the returned value's rank lies
    within ``n / accuracy`` of the middle rank."""
    return (approx_quantiles(clean, ["location"], "price_millions", [0.5],
                             ["approx_median_price_millions"], accuracy)
            .select("location", "approx_median_price_millions", F.col("n").alias("listings")))


def monthly_price_trend(clean: DataFrame) -> DataFrame:
    dated = clean.where(F.col("created_date").isNotNull())
    monthly = (dated.groupBy(F.trunc("created_date", "month").alias("month_start"))
               .agg(F.avg("price_millions").alias("mean_price_millions"),
                    F.count(F.lit(1)).alias("listings")))
    return (monthly.select("month_start", TX.year_month_label("month_start").alias("year_month"),
                           "mean_price_millions", "listings")
            .orderBy("month_start"))


def location_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("location").agg(F.count(F.lit(1)).alias("listings"))


def location_frequency(clean: DataFrame, k: int = 10) -> DataFrame:
    total = _total_rows(clean)
    ranked = top_ranked(location_counts(clean), [F.desc("listings"), F.asc("location")], k)
    return ranked.select("rank", "location", "listings",
                         (F.col("listings") / total).alias("share"))


def top_locations(clean: DataFrame, k: int) -> list[str]:
    """The k most frequent locations (ties by name), as literals."""
    return vocabulary(location_counts(clean), "location", [F.desc("listings"), F.asc("location")], k)


def amenity_counts(clean: DataFrame) -> DataFrame:
    """Mentions (repeats within a listing count) and listings per amenity."""
    mentions = (clean.select(F.explode("amenities").alias("amenity"))
                .groupBy("amenity").agg(F.count(F.lit(1)).alias("mentions")))
    listings = (clean.select(F.explode(F.array_distinct("amenities")).alias("amenity"))
                .groupBy("amenity").agg(F.count(F.lit(1)).alias("listings")))
    return mentions.join(listings, "amenity")


def amenity_frequency(clean: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_ranked(amenity_counts(clean), [F.desc("mentions"), F.asc("amenity")], k)
    return ranked.select("rank", "amenity", "mentions", "listings")


def top_amenities(clean: DataFrame, k: int = 10) -> list[str]:
    return vocabulary(amenity_counts(clean), "amenity", [F.desc("mentions"), F.asc("amenity")], k)


def amenity_combinations(clean: DataFrame, least_percent: int = 1) -> DataFrame:
    """Sets of two or more amenities that ``least_percent`` of the listings, and two at least, have together.

    ``lift`` is the share of listings with the whole set over what it would be if
    amenities were spread by chance. Sets are grown by ``pyspark.ml``'s FP-growth,
    which shuffles prefixes of listings, not pairs of amenities.
    """
    items = clean.select(F.array_distinct(F.coalesce("amenities", F.array().cast("array<string>"))).alias("items"))
    total = items.count()
    least = max(2, -(-total * least_percent // 100))
    if total < least:
        return clean.sparkSession.createDataFrame([], "amenities array<string>, listings long, share double, lift double")
    # Half a listing less than the least count, so that rounding cannot raise it.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(items).freqItemsets
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("amenities"), F.col("freq").alias("listings"))
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / total).alias("chance"))
    return (sets.withColumn("item", F.explode("amenities")).join(single, "item")
            .groupBy("amenities", "listings").agg(F.product("chance").alias("chance"))
            .select("amenities", "listings", (F.col("listings") / total).alias("share"),
                    (F.col("listings") / total / F.col("chance")).alias("lift")))


def amenity_price_impact(clean: DataFrame, k: int = 10) -> DataFrame:
    """Median price of listings with and without each top amenity.

    The k names are literals, so each listing expands to k rows without a
    join; the medians are exact per (amenity, group).
    """
    names = top_amenities(clean, k)
    if not names:
        return clean.sparkSession.createDataFrame(
            [], "amenity string, group string, median_price_millions double, listings bigint")
    pairs = clean.select("price_millions", F.explode(F.array(*[
        F.struct(F.lit(n).alias("amenity"),
                 F.when(F.array_contains("amenities", n), "With").otherwise("Without").alias("group"))
        for n in names])).alias("p")).select("p.amenity", "p.group", "price_millions")
    meds = exact_quantiles(pairs, ["amenity", "group"], "price_millions", [0.5],
                           ["median_price_millions"])
    grid = clean.sparkSession.createDataFrame(
        [(n, grp) for n in names for grp in ("With", "Without")], "amenity string, group string")
    return (grid.join(meds, ["amenity", "group"], "left")
            .select("amenity", "group", "median_price_millions",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("listings")))


def bed_bath_crosstab(clean: DataFrame) -> DataFrame:
    """Counts over the full grid of observed bedroom and bathroom values."""
    both = clean.where(F.col("bedrooms").isNotNull() & F.col("bathrooms").isNotNull())
    counts = both.groupBy("bedrooms", "bathrooms").agg(F.count(F.lit(1)).alias("listings"))
    baths = both.select(F.array_sort(F.collect_set("bathrooms"))).scalar()
    grid = (both.select("bedrooms").distinct()
            .select("bedrooms", F.explode(baths).alias("bathrooms")))
    return (grid.join(counts, ["bedrooms", "bathrooms"], "left")
            .select("bedrooms", "bathrooms",
                    F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings")))


def _pearson(a: str, b: str):
    sxy, sxx, syy = F.regr_sxy(b, a), F.regr_sxx(b, a), F.regr_syy(b, a)
    return F.try_divide(sxy, F.sqrt(sxx * syy)), F.regr_count(b, a)


def size_price_correlation(clean: DataFrame) -> DataFrame:
    corr, n = _pearson("size_sqm", "price_millions")
    r = F.when((n >= 2) & (F.regr_sxx("price_millions", "size_sqm") > 0)
               & (F.regr_syy("price_millions", "size_sqm") > 0), corr)
    return clean.agg(r.alias("correlation"), n.cast("bigint").alias("pairs"))


CORRELATION_COLUMNS = ["price", "size_sqm", "bedrooms", "bathrooms", "amenity_count", "price_per_sqm"]


def correlation_matrix(clean: DataFrame, cols: list[str] = CORRELATION_COLUMNS,
                       complete_rows: bool = False) -> DataFrame:
    """Pearson correlation of every ordered pair, in one aggregation pass.

    By default missing values drop pair by pair; ``complete_rows=True``
    drops every row with a missing value in any of ``cols`` first.
    """
    df = clean.select(*[F.col(c).cast("double").alias(c) for c in cols])
    if complete_rows:
        df = df.dropna(how="any", subset=cols)
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            tag = f"{i}_{cols.index(b)}"
            aggs += [F.regr_sxy(b, a).alias(f"sxy_{tag}"), F.regr_sxx(b, a).alias(f"sxx_{tag}"),
                     F.regr_syy(b, a).alias(f"syy_{tag}"), F.regr_count(b, a).alias(f"n_{tag}")]
            pairs.append((a, b, tag))
    row = df.agg(*aggs)
    cells = []
    for a, b, tag in pairs:
        sxy, sxx, syy, n = (F.col(f"{x}_{tag}") for x in ("sxy", "sxx", "syy", "n"))
        defined = (n >= 2) & (sxx > 0) & (syy > 0)
        value = F.lit(1.0) if a == b else F.try_divide(sxy, F.sqrt(sxx * syy))
        corr = F.when(defined, value)
        cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                              corr.alias("correlation"), n.cast("bigint").alias("pairs")))
        if a != b:
            cells.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"),
                                  corr.alias("correlation"), n.cast("bigint").alias("pairs")))
    return row.select(F.inline(F.array(*cells)))


HISTOGRAM_BINS = {"price_millions": 50, "size_sqm": 30, "price_per_sqm": 30, "amenity_count": 15}
DENSITY_BINS = {"price_millions": 50, "size_sqm": 30, "price_per_sqm": 30}
KERNEL_REACH = 40.0


def _long_values(clean: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value) rows for the given columns, nulls dropped."""
    stacked = clean.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in cols])).alias("p")).select("p.column_name", "p.value")
    return stacked.where(F.col("value").isNotNull())


def _column_stats(values: DataFrame, bins: dict[str, int]) -> DataFrame:
    """One row per column: n, lo, hi, sample stddev and bin count (a few rows)."""
    bin_map = F.create_map(*[x for c, b in bins.items() for x in (F.lit(c), F.lit(b))])
    return (values.groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"),
                 F.max("value").alias("hi"), F.stddev_samp("value").alias("s"))
            .withColumn("bins", F.element_at(bin_map, F.col("column_name"))))


def value_histograms(clean: DataFrame, bins: dict[str, int] = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins from minimum to maximum; the last bin includes the
    maximum, and a constant column gets a single bin."""
    values = _long_values(clean, list(bins))
    stats = _column_stats(values, bins).withColumn(
        "bins", F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(F.col("bins")))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / F.col("bins"))
    # The stats side has one row per histogram column, so it is broadcast.
    binned = values.join(F.broadcast(stats), "column_name").withColumn(
        "bin", F.when(F.col("w") == 0, F.lit(1)).otherwise(
            F.least(F.floor((F.col("value") - F.col("lo")) / F.col("w")) + 1, F.col("bins"))
        ).cast("int"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("listings"))
    grid = stats.select("column_name", "lo", "w",
                        F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", F.col("bin").cast("int"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
                    F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings")))


def density_curve(clean: DataFrame, bins: dict[str, int] = DENSITY_BINS, points: int = 200) -> DataFrame:
    """Gaussian kernel density at ``points`` evenly spaced values, scaled to
    the histogram (times n and the bin width).

    Values are first counted per distinct value, then each distinct value
    adds its weighted kernel at the grid points within reach; the sums are
    partially aggregated per task, so at most ``points`` rows per column
    leave a task.
    """
    values = _long_values(clean, list(bins))
    stats = (_column_stats(values, bins)
             .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
             .where(F.col("h").isNotNull() & (F.col("h") > 0))
             .withColumn("w", (F.col("hi") - F.col("lo")) / F.col("bins")))
    distinct_values = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    inv_sqrt_2pi = 0.3989422804014327
    step = (F.col("hi") - F.col("lo")) / (points - 1)
    # exp(-z^2/2) is exactly 0.0 in double precision beyond |z| of about
    # 38.6, so a value only touches grid points within 40 bandwidths; the
    # sums are unchanged and the work per value shrinks as n grows.
    first = F.greatest(F.lit(0), F.ceil((F.col("value") - KERNEL_REACH * F.col("h") - F.col("lo")) / step))
    last = F.least(F.lit(points - 1), F.floor((F.col("value") + KERNEL_REACH * F.col("h") - F.col("lo")) / step))
    near = (distinct_values.join(F.broadcast(stats), "column_name")
            .withColumn("first", F.when(step > 0, first).otherwise(F.lit(0)).cast("int"))
            .withColumn("last", F.when(step > 0, last).otherwise(F.lit(points - 1)).cast("int"))
            .where(F.col("first") <= F.col("last")))
    contrib = (near.select("column_name", "c", "value", "lo", "hi", "h", "w",
                           F.explode(F.sequence("first", "last")).alias("point"))
               .withColumn("x", F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1))
               .withColumn("z", (F.col("x") - F.col("value")) / F.col("h"))
               .withColumn("k", F.col("c") * F.lit(inv_sqrt_2pi) * F.exp(-0.5 * F.col("z") * F.col("z"))))
    # Every grid point gets a row, even where no value reaches it.
    grid = stats.select("column_name", "lo", "hi", "h", "w",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    sums = contrib.groupBy("column_name", "point").agg(F.sum("k").alias("k"))
    return (grid.join(sums, ["column_name", "point"], "left")
            .select("column_name", F.col("point").cast("int"),
                    (F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1)).alias("x"),
                    (F.coalesce(F.col("k"), F.lit(0.0)) / F.col("h") * F.col("w")).alias("density")))


BOX_MEASURES = ["price_millions", "price_per_sqm"]


def box_stats(clean: DataFrame, measures: list[str] = BOX_MEASURES, by: str = "location") -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and outlier
    counts per (measure, group)."""
    values = (clean.select(by, F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
        for m in measures])).alias("p"))
        .select("p.measure", F.col(by).alias("location"), "p.value")
        .where(F.col("value").isNotNull()))
    q = exact_quantiles(values, ["measure", "location"], "value", [0.25, 0.5, 0.75],
                        ["q1", "median", "q3"])
    q = (q.withColumn("iqr", F.col("q3") - F.col("q1"))
          .withColumn("lo_fence", F.col("q1") - 1.5 * F.col("iqr"))
          .withColumn("hi_fence", F.col("q3") + 1.5 * F.col("iqr")))
    # One row per (measure, location) on the right; a hot location's rows on
    # the left are split across tasks by adaptive skew handling.
    joined = values.join(q.select("measure", "location", "lo_fence", "hi_fence"),
                         ["measure", "location"])
    outside = (F.col("value") < F.col("lo_fence")) | (F.col("value") > F.col("hi_fence"))
    whiskers = joined.groupBy("measure", "location").agg(
        F.min(F.when(F.col("value") >= F.col("lo_fence"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("hi_fence"), F.col("value"))).alias("upper_whisker"),
        # Whiskers are the extreme values inside the fences, so the values
        # outside the whiskers are exactly those outside the fences.
        F.count_if(outside).alias("outliers"))
    return (q.join(whiskers, ["measure", "location"])
            .select("measure", "location", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                    F.col("outliers").cast("bigint"), F.col("n").alias("listings")))


def size_price_trend(clean: DataFrame) -> DataFrame:
    """Least-squares line of price in millions on size, with r² and the
    slope's standard error; undefined values are null."""
    y, x = "price_millions", "size_sqm"
    row = clean.agg(F.regr_count(y, x).alias("n"), F.regr_sxx(y, x).alias("sxx"),
                    F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"),
                    F.regr_avgx(y, x).alias("mx"), F.regr_avgy(y, x).alias("my"))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    rss = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    return row.select(
        slope.alias("slope"),
        F.when(ok, F.col("my") - F.col("sxy") / F.col("sxx") * F.col("mx")).alias("intercept"),
        F.when(ok & (F.col("syy") > 0),
               F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r2"),
        F.col("n").cast("bigint").alias("n"),
        F.when(ok & (F.col("n") >= 3), F.sqrt(rss / (F.col("n") - 2) / F.col("sxx"))).alias("slope_std_error"))


BAND_DRAWS, BAND_POINTS = 1000, 100


def size_price_trend_band(clean: DataFrame, draws: int = BAND_DRAWS, points: int = BAND_POINTS) -> DataFrame:
    """The trend line at equal steps of size, with its bootstrapped 95% band.

    A draw takes each row a Poisson number of times, which at these row counts
    equals drawing with replacement and needs no row to move: every task adds
    up the line's five sums for all draws, and one row per draw is left.
    """
    rows = clean.select(F.col("size_sqm").alias("x"), F.col("price_millions").alias("y"), "seq").dropna()
    span = rows.agg(F.min("x"), F.max("x"), F.avg("x"), F.regr_slope("y", "x"), F.avg("y")).first()
    schema = "point int, size_sqm double, fitted double, lower double, upper double"
    if span[0] is None or span[0] == span[1]:
        return clean.sparkSession.createDataFrame([], schema)
    low, high, middle, slope, level = span

    def sums(batches):
        total = np.zeros((draws, 5))
        for batch in batches:
            for a in range(0, len(batch), 2000):
                x, y, seq = (np.asarray(c.slice(a, 2000), np.float64) for c in batch.columns)
                x = x - middle
                times = np.random.default_rng(int(seq.sum())).poisson(1.0, (draws, len(x)))
                total += times @ np.column_stack([np.ones_like(x), x, y, x * x, x * y])
        yield pa.RecordBatch.from_arrays([pa.array(range(draws)), *map(pa.array, total.T)], ["draw", "n", "x", "y", "xx", "xy"])

    found = (rows.mapInArrow(sums, "draw long, n double, x double, y double, xx double, xy double")
             .groupBy("draw").agg(*(F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "xy"))).toPandas())  # a row per draw
    spread = found["n"] * found["xx"] - found["x"] ** 2
    found, spread = found[spread > 1e-9 * found["n"] * found["xx"]], spread[spread > 1e-9 * found["n"] * found["xx"]]
    slopes = ((found["n"] * found["xy"] - found["x"] * found["y"]) / spread).to_numpy()
    levels = (found["y"] / found["n"]).to_numpy() - slopes * (found["x"] / found["n"]).to_numpy()
    sizes = np.linspace(low, high, points)
    band = np.percentile(levels + np.outer(sizes - middle, slopes), [2.5, 97.5], axis=1)
    return clean.sparkSession.createDataFrame(
        [(i, float(s), float(level + slope * (s - middle)), float(a), float(b)) for i, (s, a, b) in enumerate(zip(sizes, *band))], schema)


def filter_locations(clean: DataFrame, selected: list[str] | None = None, default_k: int = 5) -> DataFrame:
    """Listings in the chosen locations; the default is the five most
    frequent, and an empty list keeps every row."""
    if selected is None:
        selected = top_locations(clean, default_k)
    rows = clean if len(selected) == 0 else clean.where(F.col("location").isin(selected))
    return rows.select("seq", "location", "price_millions", "price_per_sqm")


def listings_in_top_price_locations(clean: DataFrame, k: int = 15) -> DataFrame:
    top = median_price_by_location(clean, k).select("location", F.col("rank").alias("location_rank"))
    # ``top`` holds at most k rows, so it is broadcast.
    return (clean.join(F.broadcast(top), "location")
            .select("seq", "location", "location_rank", "price_millions", "price_per_sqm"))


def listings_with_amenity(clean: DataFrame, amenity: str = "Garden") -> DataFrame:
    return clean.select(
        "seq",
        F.array_contains("amenities", amenity).alias("has_item"),
        F.array_join("amenities", ", ").contains(F.lit(amenity)).alias("has_substring"))


def price_size_points(clean: DataFrame) -> DataFrame:
    return (clean.where(F.col("bedrooms").isNotNull())
            .select("seq", "size_sqm", "price_millions", "bedrooms"))


def distinct_locations(clean: DataFrame) -> DataFrame:
    """Distinct locations numbered by first appearance.

    The numbering runs over the aggregated location vocabulary (one row per
    location), not over listings.
    """
    firsts = clean.groupBy("location").agg(F.min("seq").alias("first_seq"),
                                           F.count(F.lit(1)).alias("listings"))
    return (top_ranked(firsts, [F.asc("first_seq")], None, "ordinal")
            .select("location", "first_seq", "ordinal", "listings"))
