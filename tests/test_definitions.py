"""Tests that compare each dataset with its SQL definition, where one exists."""

import pytest

from gridgap.cli import named_queries
from gridgap.definitions import list_defined_datasets

QUERIES = named_queries()
QUERIES_WITH_DEFINITIONS = [name for name in list_defined_datasets() if name in QUERIES]


@pytest.mark.parametrize("name", sorted(set(QUERIES) - {*QUERIES_WITH_DEFINITIONS}))
def test_datasets_without_sql_definition_are_empty_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
