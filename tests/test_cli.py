"""Tests for the command-line interface."""

from datetime import date

import pytest

from candlemill.catalog import discover_jobs
from candlemill.cli import build_parser, get_job_kwargs, main
from candlemill.models.specs import PRICE_MODEL


def parse_job_arguments(command: str) -> dict:
    return get_job_kwargs(
        build_parser().parse_args([*command.split(), "--data", "tables"])
    )


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def test_parses_options_into_typed_arguments():
    assert parse_job_arguments("market_daily") == {}
    assert parse_job_arguments("market_leaders --day 2024-06-03 --warehouse w") == {
        "day": date(2024, 6, 3),
        "warehouse_dir": "w",
    }
    assert parse_job_arguments("publish_layers --dry-run --layers mart audit") == {
        "dry_run": True,
        "layers": ["mart", "audit"],
    }
    assert parse_job_arguments("train_price_model --boosted") == {
        "spec": PRICE_MODEL.boosted()
    }


def test_strategy_options_override_only_specified_fields():
    strategy = parse_job_arguments("backtest_top_k --top-k 3 --slippage-rate 0")[
        "strategy"
    ]
    assert (strategy.top_k, strategy.min_volume, strategy.round_trip_cost_rate) == (
        3,
        100_000,
        0.002,
    )


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        parse_job_arguments("unheard_of")


def test_prints_result_and_writes_output(spark, odd_data, tmp_path, capsys):
    output_path = str(tmp_path / "result")
    assert (
        main(
            ["market_daily", "--data", odd_data, "--days", "3", "--output", output_path]
        )
        == 0
    )
    assert "total_volume" in capsys.readouterr().out
    assert spark.read.parquet(output_path).count() == 3


@pytest.mark.usefixtures("spark")
def test_table_failure_returns_nonzero_exit_code(odd_data):
    assert (
        main(["publish_layers", "--data", odd_data, "--layers", "mart", "--dry-run"])
        == 1
    )
