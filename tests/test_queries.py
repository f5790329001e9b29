"""Check that queries with reference SQL match its results on typical, edge-case and empty tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from feedwarden.queries.__main__ import main
from feedwarden.queries.catalog import all_queries
from feedwarden.sources.files import NoFilesError
from tests.compare import assert_matches_sql

QUERIES = {
    name: (query, sql)
    for name, query in all_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
FILE_BASED_QUERIES = ("read_loan_files", "read_retail_files")

# One query for each join, range partitioning or splitting strategy used on large tables.
JOIN_QUERIES = (
    "loan_rule_failures",
    "snapshot_keys",
    "ambiguous_keys",
    "probable_revisions",
    "unexplained_removals",
    "merge_retail_releases",
    "number_drift",
    "learn_range_limits",
    "gapless_row_ids",
    "loan_lineage",
    "read_loan_files",
    "validate_typed_table",
    "stream_change_alerts",
    "validate_related_tables",
    "unmatched_cancellations",
)


@pytest.fixture(scope="module")
def comparisons(request, spark, usual_folder, odd_folder, empty_folder):
    """Submit the selected comparisons up front to run concurrently, since one small query uses few cores."""
    folders = {"usual": usual_folder, "odd": odd_folder, "empty": empty_folder}

    def compare(tables, name):
        query, sql = QUERIES[name]
        assert_matches_sql(query(spark, folders[tables]), sql, folders[tables])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query_equals_sql"
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["tables"], case["name"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["usual", "odd", "empty"])
def test_query_equals_sql(comparisons, tables, name):
    if tables == "empty" and name in FILE_BASED_QUERIES:
        assert isinstance(comparisons[tables, name].exception(), NoFilesError)
    else:
        comparisons[tables, name].result()


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_large_table_strategies_match_sql(
    spark, odd_folder, as_if_large, monkeypatch, name
):
    monkeypatch.setattr("feedwarden.operators.skew.BROADCAST_BYTES", -1)
    monkeypatch.setattr("feedwarden.operators.ordering.ONE_RANGE_ROWS", -1)
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, odd_folder), sql, odd_folder)


def test_cli_lists_every_query_with_description(capsys):
    main([])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries()) and all(
        description.endswith(".") for description in descriptions.values()
    )
