"""End-to-end CLI tests, from landed API pages to a stored report."""

import inspect
import json

import pytest

from tests.compare import collect_rows
from tests.landing import cart, write_landing_tables, page, product, user
from tillworks.cli import main
from tillworks.menu import REPORTS


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        main(command.split(), spark)
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_refresh_and_report(spark, run, tmp_path):
    pages = [
        page(1, "products", [product(0, 1), product(0, 2)]),
        page(2, "carts", [cart(0, 1, (1, 2.0), (2, 5.0))]),
    ]
    write_landing_tables(tmp_path, api_pages=pages)
    counts = run(f"refresh --source {tmp_path} --warehouse catalog:cli")
    assert counts["loaded"] == {"products": 2, "carts": 2, "users": 0}
    comparison = run("compare --warehouse catalog:cli --other catalog:cli")
    assert comparison["carts"] == {"in_both": 2, "only_left": 0, "only_right": 0}

    output = run(
        f"report --name order_quantities --warehouse catalog:cli --output {tmp_path}/o"
    )
    assert run(f"folders --table {tmp_path}/o") == {
        "current": output["folders"],
        "superseded": [],
    }
    report_df = spark.read.parquet(*output["folders"]).orderBy("position")
    assert collect_rows(report_df) == [(1, 2, 5, 2, "Mug 2"), (2, 1, 2, 1, "Mug 1")]


def test_check_and_merge(run, tmp_path, warehouse):
    users = [user(1, 1), user(2, None)]
    updates = [user(3, 1, phone="777", email=None)]
    write_landing_tables(
        tmp_path, raw_products=[], raw_carts=[], raw_users=users, user_updates=updates
    )
    counts = run(f"check --landing {tmp_path} --output {tmp_path}/checked")
    assert counts["users"] == {"accepted": 1, "quarantined": 1}
    run(f"merge --entity users --landing {tmp_path} --warehouse-dir {warehouse.root}")
    merged_df = warehouse.read("users").select("email", "phone")
    assert collect_rows(merged_df) == [("user1@shop.example", "777")]


@pytest.mark.parametrize("report", REPORTS.values())
def test_reports_require_only_warehouse_inputs(report):
    parameters = inspect.signature(report).parameters.values()
    required = {
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    }
    assert required <= {"products", "lines", "users", "cutoff"}


def test_lists_names_and_rejects_unknown_query(run):
    names = run("names")
    assert set(names["reports"]) < set(names["queries"])
    with pytest.raises(SystemExit, match="no query named nothing"):
        run("query --name nothing --landing anywhere")
