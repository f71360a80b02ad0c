"""Check the rows, schema and plan scalability of every named query that has reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.types import StructType

from tallybook.catalog import get_query
from tallybook.plans import sql
from tests.comparison import assert_same_rows, run_sql
from tests.settings import CLUSTER_LIKE_SETTINGS, changed

# Spark settings per dataset: typical data, data with many ties and bad records, and empty tables.
SETTINGS = {
    "sample_tables": {},
    "crowded_tables": CLUSTER_LIKE_SETTINGS,
    "empty_tables": {},
}
# Python UDFs are allowed only for oversized strings and files that Spark cannot handle natively.
UNSCALABLE_OPERATOR_PATTERN = (
    r"CartesianProduct|NestedLoopJoin|EvalPython(?! \[(parse|hash)_oversized)"
)
COLUMNS = dict(
    line.split(": ", 1)
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


def assert_plan_scales(df: DataFrame) -> None:
    assert not re.search(
        UNSCALABLE_OPERATOR_PATTERN, df._jdf.queryExecution().sparkPlan().toString()
    )


def check_intermediate_plans(monkeypatch: pytest.MonkeyPatch) -> None:
    """Patch write, checkpoint and collect actions to check the physical plan before running."""

    def with_plan_check(action):
        def wrapper(self, *args, **kwargs):
            assert_plan_scales(self._df if isinstance(self, DataFrameWriter) else self)
            return action(self, *args, **kwargs)

        return wrapper

    for name in ("parquet", "json", "text"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_check(getattr(DataFrameWriter, name))
        )
    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(DataFrame, name, with_plan_check(getattr(DataFrame, name)))


def check(spark, name: str, data_dir: str) -> None:
    result_df = get_query(name)(spark, data_dir)
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(COLUMNS[name]).simpleString()
    )
    assert_same_rows(result_df, run_sql(sql.load_query(name), data_dir))
    assert_plan_scales(result_df)


@pytest.fixture(scope="module", params=SETTINGS)
def checks(request, spark):
    """Yield a future per selected query. Checks run concurrently as planning dominates runtime."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["checks"] == request.param
    ]
    with (
        changed(spark, SETTINGS[request.param]),
        pytest.MonkeyPatch.context() as monkeypatch,
        ThreadPoolExecutor(8) as pool,
    ):
        if request.param == "sample_tables":
            check_intermediate_plans(monkeypatch)
        yield {name: pool.submit(check, spark, name, data_dir) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.list_sql_queries())
def test_query_matches_reference_sql(checks, name):
    checks[name].result()
