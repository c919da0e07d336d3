"""Every job that has a DuckDB statement beside its operator must return the same rows."""

import pytest

from riskfeatures.operators import reference_sql, reference_sql_names
from riskfeatures.plans import catalog

from tests.oracle import assert_same_rows

ORDERED = {"p2p_flow": ["amount_usd_in"]}


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(catalog, name)(spark, sf001)
    assert_same_rows(df, reference_sql(name), sf001, ordered_by=ORDERED.get(name))


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(catalog, name)(spark, odd)
    assert_same_rows(df, reference_sql(name), odd, ordered_by=ORDERED.get(name))
