"""Each query with a reference SQL file matches it on the sf0.01 tables and on
the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from repoflux.jobs import registry
from repoflux.jobs._reference import available

from .helpers import assert_same_rows, duck_reference

# Imputed sizes depend on summation order in their last bits.
TOLERANCE = {"clean_bulk_items": 1e-9, "clean_whole_table": 1e-9}


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    job = registry.QUERIES[name]
    expected = duck_reference(root, name)
    assert_same_rows(job(spark, root), expected, rel=TOLERANCE.get(name, 1e-9))
