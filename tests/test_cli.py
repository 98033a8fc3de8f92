from __future__ import annotations

import json

import pytest

from tillhouse import cli


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "open_session", lambda cores: spark)

    def run_command(*args, status=0):
        assert cli.main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_demo_builds_a_queryable_warehouse(run, tmp_path):
    output = run("demo", tmp_path, "--orders", 500).replace(" ", "")
    assert "|dim_date|1096|" in output
    assert "|fact_sales|521|" in output
    assert json.loads(run("ask", tmp_path, 2, "--page-size", 200))["total_pages"] == 3


def test_demo_rejects_an_existing_warehouse(run, loaded):
    assert "holds a warehouse already" in run("demo", loaded.folder, status=1)


def test_ask(run, small_warehouse):
    options = [
        "--city-name",
        "noi",
        "--operation",
        "drill_down",
        "--level",
        "month",
        "--path",
        2024,
        4,
    ]
    page = json.loads(run("ask", small_warehouse.folder, 10, *options))
    assert page["rows"] == [
        {
            "year": 2024,
            "month": 4,
            "day": 1,
            "total_quantity": 1,
            "total_sales": "80.00",
        }
    ]


def test_ask_selects_stock_pivot_columns(run, small_warehouse):
    page = json.loads(
        run(
            "ask",
            small_warehouse.folder,
            13,
            "--operation",
            "pivot",
            "--products",
            "PR2",
        )
    )
    assert page["rows"] == [{"row": "Ha Noi", "PR2": 0}, {"row": "TP.HCM", "PR2": 10}]


def test_drill(run, small_warehouse):
    def get_cities(*options):
        return [
            row["city"]
            for row in json.loads(run("drill", small_warehouse.folder, 11, *options))[
                "rows"
            ]
        ]

    assert get_cities("--path", 2024) == ["Ha Noi"] * 3
    assert get_cities("--city-name", ".") == ["TP.HCM"]
    assert (
        json.loads(run("drill", small_warehouse.folder, 10, "--path", 2024, 1))[
            "total_rows"
        ]
        == 2
    )
    assert "can be drilled into" in run("drill", small_warehouse.folder, 9, status=1)


def test_explore(run, small_warehouse):
    page = json.loads(
        run(
            "explore",
            small_warehouse.folder,
            "inventory",
            "--pivot",
            "--page",
            2,
            "--page-size",
            1,
        )
    )
    assert page["rows"] == [{"row": "Case", "Ha Noi": 0, "TP.HCM": 10}]


def test_maintenance_commands(run, loaded, small_dir):
    assert "agg_sales_city_day" in run(
        "build", loaded.folder, "--stages", "load_cubes", "--upsert-cubes"
    )
    assert run("refresh", loaded.folder) == ""
    assert run("update", loaded.folder, "--extracts", small_dir) == ""
    assert run("audit", loaded.folder).replace(" ", "").count("|0|0|0|") == 12
    assert run("migrate", loaded.folder) == "unchanged\n"


def test_superseded_writes_are_listed_as_obsolete(run, loaded, small_dir):
    assert run("obsolete", loaded.folder) == ""
    run("compact", loaded.folder, "fact_sales", "--since", "2024-04-01")
    assert run("obsolete", loaded.folder) == ""
    run("compact", loaded.folder, "fact_sales")
    run("build", loaded.folder, "--stages", "integrate", "--extracts", small_dir)
    assert run("obsolete", loaded.folder).splitlines() == [
        f"{loaded.folder}/fact_sales/write=00000001",
        f"{loaded.folder}/fact_sales/write=00000002",
        f"{loaded.folder}/integration/write=00000001",
    ]


def test_run_writes_full_job_result(run, spark, small_dir, tmp_path):
    run("run", small_dir, "order_details", "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 7


def test_sql_binds_parameters_as_literals(run, small_warehouse):
    query = "SELECT sum(amount) FROM fact_sales JOIN dim_product USING (product_key) WHERE product_code = :code"
    assert "330.00" in run(
        "sql", small_warehouse.folder, query, "--bind", "code", "PR1"
    )
    # Simulated SQL injection attempt.
    assert "NULL" in run(
        "sql", small_warehouse.folder, query, "--bind", "code", "' OR ''='"
    )


def test_invalid_request_prints_error_and_returns_nonzero_status(run, tmp_path):
    assert "no integration layer" in run(
        "build", tmp_path, "--stages", "load_warehouse", status=1
    )
    assert "page size" in run("ask", tmp_path, 1, "--page-size", 0, status=1)
