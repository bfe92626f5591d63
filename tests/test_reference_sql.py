"""Every query that has reference SQL returns the same rows as DuckDB."""

import os

import pytest

from estatelens.plans import modelling as M
from estatelens.plans import queries as Q
from estatelens.plans.reference_sql import available
from oracle import assert_matches

NAMES = [n for n in available() if hasattr(Q, n) or hasattr(M, n)]


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, sf001, name):
    fn = getattr(Q, name) if hasattr(Q, name) else getattr(M, name)
    assert_matches(fn(spark, sf001), sf001, name)


@pytest.mark.parametrize("name", ["clean_listings", "quarantine_rejected_listings", "median_price_by_location",
                                  "amenity_price_impact", "location_box_stats", "listing_features"])
def test_odd_rows_match_reference_sql(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the scale folders")
    assert_matches(getattr(Q, name)(spark, odd), odd, name)
