"""Every query with a SQL equivalent must return the same columns, types and rows as DuckDB."""

import pkgutil
from importlib import import_module

import pytest

from tallyhouse import recipes
from tallyhouse.sources.schemas import SCHEMAS
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    data_dir,
    pair_queries_with_sql,
    write_tables,
)

REPORTS = {}
for domain in ("marketplace", "passengers", "credit"):
    modules = (
        import_module(f"tallyhouse.{domain}.{submodule}")
        for submodule in ("queries", "sql")
    )
    REPORTS |= pair_queries_with_sql(*modules)

RECIPES = {}
for entry in pkgutil.iter_modules(recipes.__path__, "tallyhouse.recipes."):
    RECIPES |= pair_queries_with_sql(
        import_module(entry.name), import_module(entry.name)
    )


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    return {
        "shared": data_dir("sf0.01"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, [])
        ),
    }


@pytest.mark.parametrize("tables", ["shared", "odd", "empty"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, folders, name, tables):
    query, sql = REPORTS[name]
    assert_matches_sql(query(spark, folders[tables]), sql, folders[tables])


@pytest.mark.parametrize("tables", ["shared", "odd"])
@pytest.mark.parametrize("name", RECIPES)
def test_recipe_matches_sql(spark, folders, name, tables):
    query, sql = RECIPES[name]
    assert_matches_sql(query(spark, folders[tables]), sql, folders[tables])
