"""Test Spark session handling and the CLI."""

import time
from types import SimpleNamespace

import pytest

from pitchlake import cli
from pitchlake.queries.warehouse import int_matches
from pitchlake.runtime import configure, run_concurrently, scratch_folder
from pitchlake.sources.store import TableStore
from tests.datasets import staged, write_inputs
from tests.support import assert_same_rows, expected_rows, collect_rows


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    assert scratch_folder(spark, "rows").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "rows")


def test_results_are_independent_of_session_config(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    session.conf.set("spark.sql.ansi.enabled", False)
    matches = collect_rows(int_matches(session, awkward_dir))
    assert_same_rows(matches, expected_rows("int_matches", awkward_dir))


def test_configure_preserves_user_tuning_overrides(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", "64")
    assert (
        configure(session).conf.get("spark.sql.parquet.columnarReaderBatchSize") == "64"
    )


def test_configure_does_not_reenable_broadcast_joins(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(session)
    assert (
        session.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) is None
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: finished.append(time.sleep(0.2)))
    assert finished


def test_cli_prints_and_saves_result(spark, clean_dir, tmp_path, capsys):
    assert cli.main(["dim_teams", clean_dir, "--save-to", str(tmp_path)]) == 0
    assert "Alder FC" in capsys.readouterr().out
    assert TableStore(spark, tmp_path).read("dim_teams").count() == 2


def test_cli_returns_nonzero_exit_code_on_failed_check(spark, clean_dir, tmp_path):
    assert cli.main(["staging_contract", clean_dir]) == 0
    duplicates_dir = write_inputs(tmp_path, teams_raw=[staged("teams", "{}")] * 2)
    assert cli.main(["staging_contract", duplicates_dir]) == 1
