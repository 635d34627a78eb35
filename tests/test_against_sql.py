"""Every query with reference SQL returns the same rows as DuckDB running it.

Runs on the small scale factor and on the odd tables (nulls, repeated rows
and repeated keys).
"""

import os

import pytest

from staffbook import runs
from staffbook.plans.sql import available, reference_sql
from tests.compare import assert_same_bag, duck

DATASETS = ("sf0.01", "odd")

# Columns whose value is left open among tied rows, so they are not compared.
OPEN_COLUMNS = {}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, data_root, dataset, name):
    tables_dir = os.path.join(data_root, dataset)
    result = getattr(runs, name)(spark, tables_dir)
    expected = duck(tables_dir, reference_sql(name))
    open_cols = OPEN_COLUMNS.get(name, [])
    if open_cols:
        keep = [i for i, c in enumerate(result.columns) if c not in open_cols]
        result = result.select(*[result.columns[i] for i in keep])
        expected = [tuple(r[i] for i in keep) for r in expected]
    assert_same_bag(result, expected)
