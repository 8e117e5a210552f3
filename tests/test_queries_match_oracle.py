"""Every named query equals its DuckDB restatement on the small and the deliberately odd tables."""

import pytest

from epochal import queries as q
from epochal.plans.oracle import oracle_statements

from .compare import assert_same

STATEMENTS = oracle_statements()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_oracle(spark, data_root, folder, name):
    tables = str(data_root / folder)
    assert_same(getattr(q, name)(spark, tables), tables, STATEMENTS[name])
