"""Keep-first deduplication of scraped listings.

"First" means the smallest ``seq``. Rather than a window partitioned by the
key (one task would have to sort every row of a hot url or of the null-url
group), each step aggregates ``min(seq)`` per key -- partial aggregation
combines hot keys on the map side -- and keeps the rows whose ``seq`` is in
the result with a semi join on ``seq``, which is unique and spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

URL_KEY = ["url"]
TITLE_PRICE_KEY = ["title", "price_text"]


def keep_first(df: DataFrame, keys: list[str], order_col: str = "seq") -> DataFrame:
    """Rows of ``df`` that come first (smallest ``order_col``) for their key.

    Null key values form one group, like any other value.
    """
    firsts = df.groupBy(*keys).agg(F.min(order_col).alias(order_col))
    return df.join(firsts.select(order_col), order_col, "left_semi")


def dedup_by_url(df: DataFrame) -> DataFrame:
    return keep_first(df, URL_KEY)


def dedup_by_title_price(df: DataFrame) -> DataFrame:
    return keep_first(df, TITLE_PRICE_KEY)


def dedup_raw_listings(raw: DataFrame) -> DataFrame:
    """First scrape of each url, then the first of each (title, price text).

    The surviving ``seq`` values are found from the key columns alone; whole
    rows are joined to them once.
    """
    kept = dedup_by_title_price(dedup_by_url(raw.select("seq", *URL_KEY, *TITLE_PRICE_KEY)))
    return raw.join(kept.select("seq"), "seq", "left_semi")


def duplicate_counts(raw: DataFrame) -> DataFrame:
    """Surplus rows per key, both counted on the untouched input.

    ``count(DISTINCT struct(keys))`` treats null members as values, so a
    null url counts as one key.
    """
    row = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*URL_KEY)).alias("url"),
        F.count_distinct(F.struct(*TITLE_PRICE_KEY)).alias("title_price"),
    )
    return (row.select("rows", F.stack(F.lit(2), F.lit("url"), "url",
                                       F.lit("title_price"), "title_price")
                       .alias("key_name", "distinct_keys"))
            .select("key_name", "rows", "distinct_keys",
                    (F.col("rows") - F.col("distinct_keys")).alias("surplus")))
