"""Market figures as they were known at a given moment."""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from estatelens.operators.ranking import number_rows, running_count

# Listings of a location whose medians one task follows.
BLOCK = 100_000


def running_medians(earlier: list[float], below: int, arrivals: list[tuple[int, float, int]]) -> list[float]:
    """Median after each arrival (number, value, side), where numbers count all values so far.

    ``earlier`` holds the former values that can still become the median, and ``below``
    counts the smaller ones. An arrival of side -1 or 1 is too small or too large to
    become it.
    """
    low, high, medians = [], list(earlier), []  # low is kept negated, its largest value first
    heapify(high)
    for number, value, side in arrivals:
        if side < 0:
            below += 1
        elif side == 0 and low and value <= -low[0]:
            heappush(low, -value)
        elif side == 0:
            heappush(high, value)
        half = (number + 1) // 2 - below
        while len(low) < half:
            heappush(low, -heappop(high))
        while len(low) > half:
            heappush(high, -heappop(low))
        medians.append(-low[0] if number % 2 else (high[0] - low[0]) / 2)
    return medians


def _block_medians(rows: pd.DataFrame) -> pd.DataFrame:
    own = rows[rows["own"]].sort_values("number")
    found = running_medians(rows.loc[~rows["own"], "value"].tolist(), int(own["below"].iloc[0]),
                            list(zip(own["number"].tolist(), own["value"].tolist(), own["side"].tolist())))
    return pd.DataFrame({"place": own["place"], "number": own["number"], "median": found})


def medians_by_arrival(arrivals: DataFrame, places: DataFrame, block: int = BLOCK) -> DataFrame:
    """``median`` of the first ``number`` values of each ``place``, for every number.

    ``arrivals`` holds place, number (from 1 in each place) and value; ``places`` holds
    place, its values ``n`` and those of the places before it, ``start``. A place of
    any size is split into blocks of successive arrivals. While a block arrives, the
    median can only move among as many values as the block has, so each block takes the
    value ranges around the median from earlier blocks, and counts of the rest.
    """
    ranked = number_rows(arrivals, [F.asc("place"), F.asc("value"), F.asc("number")], "position", "long").join(places, "place")
    values = ranked.select("place", "number", "value", F.expr(f"(number - 1) div {block}").alias("block"),
                           F.expr(f"(position - start - 1) div {block}").alias("range"))
    values = values.checkpoint()
    last = F.expr(f"(n - 1) div {block}")
    grid = (places.select("place", "n", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
            .select("*", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("range")))
    cells = values.groupBy("place", "block", "range").agg(F.count("*").alias("held"))
    by_range = Window.partitionBy("place", "range").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    by_block = Window.partitionBy("place", "block").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    sums = (grid.join(cells, ["place", "block", "range"], "left").fillna(0, ["held"])
            .withColumn("so_far", F.sum("held").over(by_range))
            .withColumn("before", F.col("so_far") - F.col("held"))
            .withColumn("under", F.sum("so_far").over(by_block) - F.col("so_far"))
            .withColumn("below", F.sum("before").over(by_block) - F.col("before")))
    # The least and the greatest rank that a median of this block can have once all of the block has arrived.
    least = F.expr(f"block * {block} div 2")
    greatest = F.least(F.col("n"), (F.col("block") + 1) * block) - least - 1
    blocks = (sums.where((F.col("under") + F.col("so_far") > least) & (F.col("under") <= greatest)).groupBy("place", "block")
              .agg(F.min("range").alias("first"), F.max("range").alias("last"), F.min_by("below", "range").alias("below"))).checkpoint()
    own = values.join(blocks, ["place", "block"]).select(
        "place", "block", "number", "value", F.lit(True).alias("own"), "below",
        F.when(F.col("range") < F.col("first"), -1).when(F.col("range") > F.col("last"), 1).otherwise(0).alias("side"))
    # For b blocks of one place these are about b log b rows: some dozen for each 100,000 listings, none for smaller places.
    needed = blocks.where("block > 0").select("place", F.col("block").alias("for_block"), F.explode(F.sequence("first", "last")).alias("range"))
    earlier = values.join(F.broadcast(needed), ["place", "range"]).where("block < for_block").select(
        "place", F.col("for_block").alias("block"), "number", "value", F.lit(False).alias("own"), F.lit(0).cast("long").alias("below"), F.lit(0).alias("side"))
    return own.unionByName(earlier).groupBy("place", "block").applyInPandas(_block_medians, "place string, number long, median double")


def medians_at_request(requests: DataFrame, listings: DataFrame, block: int = BLOCK) -> DataFrame:
    """Each request with the number of ``listings`` seen in its location by then and their ``median_price_millions``.

    ``listings`` needs location, scraped_at and price_millions; locations are compared
    in lower case. Without listings, or without a time, a request has the count 0 and
    no median.
    """
    place = F.lower("location").alias("place")
    offered = listings.where("location is not null and scraped_at is not null and price_millions is not null").select(
        place, F.col("scraped_at").alias("at"), "seq", F.col("price_millions").alias("value"))
    asked = requests.select(place, F.col("requested_at").alias("at"), "request_id")
    events = offered.unionByName(asked, allowMissingColumns=True)
    order = [F.asc("place"), F.asc("at"), F.col("value").isNull().asc(), F.asc("seq"), F.asc("request_id")]
    seen = running_count(events, order, F.col("value").isNotNull(), "seen").checkpoint()
    places = seen.where("value is not null").groupBy("place").agg((F.min("seen") - 1).alias("start"), F.count("*").alias("n")).checkpoint()
    arrivals = seen.where("value is not null").join(places, "place").select("place", (F.col("seen") - F.col("start")).alias("number"), "value")
    known = (seen.where("value is null").join(places, "place", "left")
             .select("request_id", "place", F.coalesce(F.col("seen") - F.col("start"), F.lit(0)).alias("number")))
    found = known.join(medians_by_arrival(arrivals, places, block), ["place", "number"], "left")
    return requests.join(found, "request_id").select("request_id", "requested_at", "location", F.col("median").alias("median_price_millions"),
                                                     F.col("number").alias("listings"))
