"""Test each SQL-expressible plan against its reference query on typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from tests.awkward_data import make_edge_case_tables
from tests.builders import write_data_dir
from tests.comparison import assert_same_table, run_sql
from tickerloom.cli import get_all_plans
from tickerloom.plans.definitions import load_definition_sql

PLANS = get_all_plans()
SQL_FOLDER = resources.files("tickerloom.plans") / "sql"
STATEMENTS = {
    name: name for name in PLANS if (SQL_FOLDER / f"{name}.sql").is_file()
} | {
    "apply_per_ticker": "smoothed_relative_strength",
}

# Plans that return rows even for empty input, or that write data or branch during execution.
MUST_HANDLE_EMPTY_TABLES = (
    "feature_table",
    "feature_matrix",
    "training_set_audit",
    "confusion_matrix",
    "confidence_calibration",
    "drift_report",
)
CASES = [
    *((name, "awkward") for name in STATEMENTS),
    *((name, "usual") for name in STATEMENTS),
    *((name, "empty") for name in MUST_HANDLE_EMPTY_TABLES),
]


@pytest.fixture(scope="module")
def folders(tmp_path_factory, small_data) -> dict[str, str]:
    return {
        "awkward": write_data_dir(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
        ),
        "usual": small_data,
        "empty": write_data_dir(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected plans concurrently, since each mostly waits on small Spark jobs."""

    def run_plan(name: str, data: str):
        return PLANS[name](spark, folders[data]).toArrow()

    items = request.session.items
    selected_cases = [
        item.callspec.params for item in items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(run_plan, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_plan_matches_reference_sql(results, folders, name, data):
    # Drift statistics round their inputs, and floating-point error can round a tie either way.
    tolerance = 1e-6 if "drift" in name else 1e-9
    expected = run_sql(load_definition_sql(STATEMENTS[name]), folders[data])
    assert_same_table(results[name, data].result(), expected, tolerance)
