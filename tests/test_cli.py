"""Tests for the command-line interface."""

import pytest

from tests.support import get_data_dir, to_epoch_seconds, collect_sorted_rows
from tillwatch.cli import COMMANDS, main


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0
    assert f"usage: tillwatch {command}" in capsys.readouterr().out


def test_hot_items_job_consumes_published_files(spark, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "views.csv").write_text(
        f"1,10,1,pv,{to_epoch_seconds(1)}\n2,10,1,pv,{to_epoch_seconds(2)}\n1,20,1,pv,{to_epoch_seconds(3)}\n"
    )
    topic = f"messages:{tmp_path}/topic"
    main(
        ["publish-files", "--source", f"{tmp_path}/files", "--destination", topic],
        spark,
    )
    options = ["--window", "10s", "--slide", "5s", "--n", "1", "--mode", "finish"]
    main(
        ["hot-items", "--source", topic, "--output", f"{tmp_path}/out", *options], spark
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/rankings").drop("batch_id")
    ) == [(5, 1, 10, 2), (10, 1, 10, 2)]


def test_ingest_uses_configured_time_zone(spark, tmp_path):
    (tmp_path / "a.log").write_text("192.0.2.1 - - 01/01/2024:08:00:05 +0000 GET /\n")
    options = [
        "--line-format",
        "access-logs",
        "--time-zone",
        "Asia/Shanghai",
        "--load",
        "first",
        "--strict",
    ]
    main(
        [
            "ingest",
            "--lines",
            f"{tmp_path}/a.log",
            "--output",
            f"{tmp_path}/out",
            *options,
        ],
        spark,
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/kind=events"), "ts", "url"
    ) == [(5, "/")]


def test_batch_job_output_matches_query_output(spark, tmp_path):
    data_dir = get_data_dir("sf0.001")
    main(
        [
            "unpaid-orders",
            "--order-events",
            f"{data_dir}/order_events.parquet",
            "--output",
            str(tmp_path),
        ],
        spark,
    )
    main(
        [
            "query",
            "--name",
            "unpaid_orders_job",
            "--tables",
            data_dir,
            "--output",
            f"{tmp_path}/query",
        ],
        spark,
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/unpaid_orders")
    ) == collect_sorted_rows(spark.read.parquet(f"{tmp_path}/query"))


def test_score_command_uses_model_saved_by_train_command(spark, tmp_path, capsys):
    behaviors_path = f"{get_data_dir('sf0.001')}/behaviors.parquet"
    options = [
        "--behaviors",
        behaviors_path,
        "--cutoff",
        "2024-03-02",
        "--model-path",
        f"{tmp_path}/model",
    ]
    main(["train-propensity", *options], spark)
    main(["score-propensity", *options], spark)
    assert "probability" in capsys.readouterr().out
