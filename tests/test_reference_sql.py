"""Every report with a reference query equals it on the small tables and on the odd copy.

The reference is independent DuckDB SQL over the same Parquet files; results
are compared as multisets (doubles to 6 decimals).
"""

import os

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from tripstar.plans import catalog
from tripstar.plans.reference import reference_queries

NAMES = sorted(reference_queries())


@pytest.fixture(scope="module")
def refs():
    return reference_queries()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_small(spark, sf_small, refs, name):
    con = duck(sf_small)
    got = rows_of_spark(getattr(catalog, name)(spark, sf_small))
    want = rows_of_duck(con, refs[name])
    assert not diff(got, want), diff(got, want)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd(spark, data_root, refs, name):
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd copy of the tables")
    con = duck(odd)
    got = rows_of_spark(getattr(catalog, name)(spark, odd))
    want = rows_of_duck(con, refs[name])
    assert not diff(got, want), diff(got, want)
