"""Asking prices followed from one scrape of a listing to the next."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.text import parse_price_with_units
from estatelens.operators.ranking import number_rows

SAME_PRICE = 1e-9  # relative difference up to which two prices are equal


def priced_scrapes(raw: DataFrame) -> DataFrame:
    """Scrapes with a url and a price, read with its unit."""
    return (raw.select("seq", "url", "scraped_at", parse_price_with_units("price_text").alias("price"))
            .where(F.col("url").isNotNull() & F.col("price").isNotNull()))


def successive(scrapes: DataFrame) -> DataFrame:
    """Each scrape but a listing's first, with the columns of the one before it named ``previous_``.

    Scrapes are sorted by url and ``seq`` over all tasks and numbered, and each
    is joined to the number before its own. A url with any number of scrapes is
    spread over tasks like the rest.
    """
    numbered = number_rows(scrapes, [F.asc("url"), F.asc("seq")], "n", "long")
    before = numbered.select((F.col("n") + 1).alias("n"), *[F.col(c).alias(f"previous_{c}") for c in scrapes.columns])
    return numbered.join(before, "n").where(F.col("url") == F.col("previous_url")).drop("n")


def price_changes(raw: DataFrame) -> DataFrame:
    """One row per priced scrape whose price differs from that of the listing's scrape before it."""
    change = F.col("price") - F.col("previous_price")
    changed = F.abs(change) > SAME_PRICE * F.greatest(F.abs("price"), F.abs("previous_price"))
    return (successive(priced_scrapes(raw)).where(changed)
            .select("seq", "url", "scraped_at", "previous_seq", "previous_price", "price", change.alias("change"),
                    F.try_divide(100 * change, "previous_price").alias("change_percent")))


def monthly_levels(pairs: list[tuple[date, date, int, float]]) -> dict[date, float]:
    """Least-squares log price level of each month from (earlier month, later month, pairs, summed log price ratio).

    The first month that a pair joins to another has level 0. Months that no chain
    of pairs links to it are left out.
    """
    pairs = [p for p in pairs if p[0] != p[1]]
    if not pairs:
        return {}
    months, grew = {min(min(a, b) for a, b, *_ in pairs)}, True
    while grew:
        linked = {m for a, b, *_ in pairs if a in months or b in months for m in (a, b)}
        months, grew = months | linked, not linked <= months
    order = sorted(months)
    at = {m: i for i, m in enumerate(order)}
    normal, right = np.zeros((len(order), len(order))), np.zeros(len(order))
    for a, b, n, ratio in pairs:
        if a in months:
            i, j = at[a], at[b]
            normal[[i, j, i, j], [i, j, j, i]] += [n, n, -n, -n]
            right[[j, i]] += [ratio, -ratio]
    return dict(zip(order, [0.0, *np.linalg.solve(normal[1:, 1:], right[1:])]))


def repeat_price_index(raw: DataFrame) -> DataFrame:
    """``price_index`` of each ``month`` with a priced scrape, 100 at its start, and the ``pairs`` that join it to other months.

    Only successive scrapes of one listing are compared, so a changing mix of
    homes does not move the index. Spark adds the log price ratios up by pair of
    months; the table of months that is left is solved on the driver. Months that are
    not linked to the first have no index.
    """
    month = F.to_date(F.date_trunc("month", "scraped_at")).alias("month")
    scrapes = priced_scrapes(raw).where("price > 0").select("seq", "url", month, "price")
    found = (successive(scrapes).groupBy("previous_month", "month")
             .agg(F.count("*"), F.sum(F.log(F.col("price") / F.col("previous_price")))).collect())  # months squared at most
    levels = monthly_levels([tuple(r) for r in found])
    joined: dict[date, int] = {}
    for a, b, n, _ in found:
        for m in {a, b} if a != b else ():
            joined[m] = joined.get(m, 0) + n
    rows = [(m, 100 * float(np.exp(levels[m])) if m in levels else None, joined.get(m, 0))
            for m, in scrapes.select("month").distinct().orderBy("month").collect()]
    return raw.sparkSession.createDataFrame(rows, "month date, price_index double, pairs long")
