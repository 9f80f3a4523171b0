"""Tests that every query handles empty input tables, as on a new shop's first day."""

import pytest

from storepulse.queries.catalog import discover_queries
from tests.hostile_tables import generate_edge_case_tables, write_tables
from tests.support import side_by_side


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, tmp_path_factory):
        empty_tables = {
            table: [] for table in generate_edge_case_tables(stragglers=False)
        }
        data_dir = write_tables(empty_tables, tmp_path_factory.mktemp("empty"))
        with side_by_side(
            request, lambda name: discover_queries()[name](spark, data_dir).count()
        ) as futures:
            yield futures

    @pytest.mark.parametrize("case", discover_queries())
    def test_query_returns_no_rows(self, runs, case):
        assert runs[case].result() == 0
