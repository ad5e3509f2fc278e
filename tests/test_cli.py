"""Tests for the command-line interface."""

import pytest

from tests.awkward_shop import PAYMENT_CSV_HEADER
from tests.support import assert_matches_sql, collect_rows
from tillhouse import Warehouse, sql
from tillhouse.cli import main


def test_lists_jobs_with_descriptions_and_settings(capsys):
    assert main([]) == 0
    lines = {line.split()[0]: line for line in capsys.readouterr().out.splitlines()}
    assert set(sql.list_statement_names()) < lines.keys()
    assert "best-selling" in lines["top_products_by_quantity"]
    assert lines["stream_fact_append"].endswith("[inbox, every]")


def test_writes_full_result_to_output_path(spark, small_sample, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(["weekly_sales", "--source", small_sample, "--output", output_path]) == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path),
        small_sample,
        sql.load_statement("weekly_sales"),
    )


def test_passes_settings_to_job(spark, small_sample, tmp_path):
    arguments = [
        "--source",
        small_sample,
        "--warehouse",
        str(tmp_path),
        "--set",
        "now=2030-01-01",
    ]
    assert main(["inventory_stale_refresh", *arguments]) == 0
    timestamps = collect_rows(
        Warehouse(spark, str(tmp_path)).read("source/ops_inventory"), "updated_at"
    )
    assert {timestamp.year for (timestamp,) in timestamps} == {2030}


def test_exit_code_reflects_check_results(spark, awkward, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path)]
    assert (
        main(["source_consistency_checks", "--source", awkward, *warehouse_args]) == 1
    )
    assert "failed source_consistency" in capsys.readouterr().err
    assert main(["unpaid_sales", "--layer", "source", *warehouse_args]) == 1
    assert main(["source_tables_init", "--source", awkward, *warehouse_args]) == 0
    assert main(["unpaid_sales", "--layer", "source", *warehouse_args]) == 0


def test_accepts_csv_input(spark, tmp_path, capsys):
    (tmp_path / "payments_12.csv").write_text(
        PAYMENT_CSV_HEADER.replace("method", "way")
    )
    assert main(["payment_file_header_check", "--payment-files", str(tmp_path)]) == 0
    assert "|12|false|method|0|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["no_such_job"], "there is no job"),
        (["star_warehouse_load"], "--warehouse is needed"),
        (["weekly_sales", "--set", "count=3"], "has no setting count"),
        (["customer_rfm_scores", "--set", "today=soon"], "soon"),
        (["stream_fact_append", "--warehouse", "unused"], "needs --set inbox"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err
