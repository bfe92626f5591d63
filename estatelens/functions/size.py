"""Area parsing: normalise size text to square metres and mine size mentions.

Both rules remove commas and ignore case. A number is digits with an
optional decimal part; white space between parts is optional and there are
no word boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion factors to square metres.
SQM_PER_ACRE = 4046.86
SQM_PER_SQFT = 0.092903

# Units as they are written, and the amounts before them. Group 1 holds the
# amount; in a range it holds the lower one and group 2 the upper one.
NUM = r"[0-9]+(?:\.[0-9]+)?"
METRES = r"\s*(?:sqm|m²|square meter)"
METRIC_RE = f"({NUM}){METRES}"
RANGE_RE = rf"({NUM})\s*(?:[–-]|to)\s*{METRIC_RE}"
FEET_RE = rf"({NUM})\s*sq\.?\s*ft"
ACRE_RE = rf"([0-9]+/[0-9]+|{NUM})\s*-?\s*acre"

# Thresholds of the mention miner: the smallest value each form keeps, in its
# own unit, and the floor every candidate must reach in square metres.
MIN_RANGE_SQM = 30.0
MIN_METRIC_SQM = 30.0
MIN_FEET = 300.0
MIN_ACRES = 0.05
MIN_CANDIDATE_SQM = 30.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _prepared(c) -> Column:
    return F.lower(F.regexp_replace(_col(c), ",", ""))


def _acres(amount: Column) -> Column:
    """Acres from a fraction 'a/b' (null when b is 0) or a plain number."""
    num = F.substring_index(amount, "/", 1).try_cast("double")
    den = F.substring_index(amount, "/", -1).try_cast("double")
    return F.when(amount.contains("/"), F.try_divide(num, den)).otherwise(amount.try_cast("double"))


def normalize_size(c) -> Column:
    """Square metres by unit priority: first acre amount, else first metric
    amount, else first square-feet amount, else null. No thresholds."""
    text = _prepared(c)
    acre_amount = F.regexp_extract(text, ACRE_RE, 1)
    metric = F.regexp_extract(text, METRIC_RE, 1).try_cast("double")
    feet = F.regexp_extract(text, FEET_RE, 1).try_cast("double")
    return (F.when(text.rlike(ACRE_RE), _acres(acre_amount) * F.lit(SQM_PER_ACRE))
            .otherwise(F.coalesce(metric, feet * F.lit(SQM_PER_SQFT))))


def mine_size_mentions(c) -> Column:
    """Label of the largest plausible area mentioned anywhere in the text.

    Candidates of the four forms (range, metric, feet, acre) are kept when
    they pass their form's threshold in its own unit and reach 30 m²; the
    largest wins, ties going to the earlier form and then the earlier
    mention. Null when no candidate remains.
    """
    text = _prepared(c)

    def candidates(form: int, amounts: Column, labels: Column, to_sqm, minimum: float) -> Column:
        pairs = F.arrays_zip(amounts.alias("a"), labels.alias("l"))
        ranked = F.transform(pairs, lambda p, i: F.struct(
            to_sqm(p["a"]).alias("sqm"), F.lit(-form).alias("form"), (-i).alias("pos"),
            p["l"].alias("label"), p["a"].alias("amount")))
        return F.transform(
            F.filter(ranked, lambda s: (s["amount"] >= minimum) & (s["sqm"] >= MIN_CANDIDATE_SQM)),
            lambda s: F.struct(s["sqm"], s["form"], s["pos"], s["label"]))

    def numbers(strings: Column) -> Column:
        return F.transform(strings, lambda m: m.try_cast("double"))

    lo = F.regexp_extract_all(text, F.lit(RANGE_RE), 1)
    hi = F.regexp_extract_all(text, F.lit(RANGE_RE), 2)
    range_labels = F.transform(F.arrays_zip(lo.alias("a"), hi.alias("b")),
                               lambda p: F.concat(p["a"], F.lit("–"), p["b"], F.lit(" sqm")))
    metric = F.regexp_extract_all(text, F.lit(METRIC_RE), 1)
    feet = F.regexp_extract_all(text, F.lit(FEET_RE), 1)
    acre = F.regexp_extract_all(text, F.lit(ACRE_RE), 1)

    allc = F.concat(
        candidates(0, numbers(hi), range_labels, lambda a: a, MIN_RANGE_SQM),
        candidates(1, numbers(metric), F.transform(metric, lambda m: F.concat(m, F.lit(" sqm"))),
                   lambda a: a, MIN_METRIC_SQM),
        candidates(2, numbers(feet), F.transform(feet, lambda m: F.concat(m, F.lit(" sq ft"))),
                   lambda a: a * F.lit(SQM_PER_SQFT), MIN_FEET),
        candidates(3, F.transform(acre, _acres), F.transform(acre, lambda m: F.concat(m, F.lit(" acre"))),
                   lambda a: a * F.lit(SQM_PER_ACRE), MIN_ACRES),
    )
    return F.when(F.size(allc) > 0, F.array_max(allc)["label"])
