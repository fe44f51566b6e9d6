"""Streams give the batch result whatever the batches, their order, repeats and restarts."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from pitchlake.queries import streams
from pitchlake.sources.inputs import InputFolder
from pitchlake.sources.store import TableStore
from pitchlake.streaming.rankings import LEAGUE_TABLES, UnconvertibleValueError
from tests.datasets import SCHEMAS, add_file, delivery, match, read_rows, write_inputs
from tests.support import assert_same_rows, expected_rows, collect_rows


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (streams.staging_stream, "bronze_objects"),
        (streams.live_table_stream, "bronze_objects"),
        (streams.top_scorers_stream, "bronze_objects"),
        (streams.api_health_stream, "api_responses"),
    ],
)
def test_shuffled_batches_with_a_stop(
    spark, awkward_dir, tmp_path, stop_at_commit, query, table
):
    tables = {name: read_rows(awkward_dir, name) for name in SCHEMAS}
    rows = tables.pop(table)
    inputs = write_inputs(tmp_path / "inputs", **tables)
    output = tmp_path / "output"

    def drain_and_compare():
        drained = collect_rows(query(spark, inputs, output))
        assert_same_rows(drained, expected_rows(query.__name__, inputs))
        return TableStore(spark, output).version

    add_file(inputs, table, rows[:40])
    drain_and_compare()
    add_file(inputs, table, rows[30:90])
    stop_at_commit(1)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        query(spark, inputs, output)
    add_file(inputs, table, rows[90:])
    version = drain_and_compare()
    add_file(inputs, table, rows[:60])
    assert drain_and_compare() == version


def test_a_batch_that_is_replayed_after_its_commit_counts_once(
    spark, awkward_dir, tmp_path
):
    commit = TableStore.commit

    def commit_then_stop(store):
        commit(store)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "commit", commit_then_stop)
        streams.api_health_stream(spark, awkward_dir, tmp_path)
    windows = collect_rows(streams.api_health_stream(spark, awkward_dir, tmp_path))
    assert_same_rows(windows, expected_rows("api_health_stream", awkward_dir))


def test_all_input_is_drained_in_batches_of_bounded_bytes(spark, tmp_path):
    for number, league in enumerate(["A", "B", "C"]):
        add_file(
            tmp_path,
            "bronze_objects",
            [_make_match_delivery(number, (1, 0), league=league)],
        )
    landed = InputFolder(spark, tmp_path).delivery_stream(batch_bytes=1)
    table = LEAGUE_TABLES.follow(landed, f"{tmp_path}/output")
    assert dict(collect_rows(table, "team_id", "points")) == {57: 9, 58: 0}
    assert TableStore(spark, tmp_path / "output").version == 3


def test_a_file_with_an_old_timestamp_is_not_skipped(spark, tmp_path):
    add_file(tmp_path, "bronze_objects", [_make_match_delivery(1, (1, 0))])
    streams.live_table_stream(spark, tmp_path, tmp_path / "output")
    copied_from_an_archive = add_file(
        tmp_path, "bronze_objects", [_make_match_delivery(2, (0, 1))]
    )
    os.utime(copied_from_an_archive, (1e9, 1e9))
    table = streams.live_table_stream(spark, tmp_path, tmp_path / "output")
    assert dict(collect_rows(table, "team_id", "points")) == {57: 0, 58: 3}


def test_results_are_corrected_and_withdrawn(spark, tmp_path):
    def points_after(row):
        add_file(tmp_path, "bronze_objects", [row])
        table = streams.live_table_stream(spark, tmp_path, tmp_path / "output")
        return dict(collect_rows(table, "team_id", "points"))

    assert points_after(_make_match_delivery(1, (1, 0))) == {57: 3, 58: 0}
    with pytest.raises(UnconvertibleValueError, match="PL_matches_2024"):
        flawed = {**match(2, 57, 58), "score": {"fullTime": {"home": "n/a", "away": 0}}}
        points_after(
            delivery(2, "matches", {"matches": [match(1, 57, 58, (0, 1)), flawed]})
        )
    published = TableStore(spark, tmp_path / "output").read(LEAGUE_TABLES.name)
    assert dict(collect_rows(published, "team_id", "points")) == {57: 3, 58: 0}
    assert points_after(_make_match_delivery(3, (1, 1))) == {57: 1, 58: 1}
    assert points_after(delivery(4, "matches", "{}")) == {}


def test_a_player_who_is_pushed_out_of_the_top_ten_has_no_row(spark, tmp_path):
    def players_after(number, goals_by_player):
        scorers = [
            {"player": {"id": player}, "goals": n}
            for player, n in goals_by_player.items()
        ]
        document = {"competition": {"id": 9}, "season": {"id": 70}, "scorers": scorers}
        add_file(
            tmp_path,
            "bronze_objects",
            [delivery(number, "scorers", document, f"G{number}")],
        )
        ranking = streams.top_scorers_stream(spark, tmp_path, tmp_path / "output")
        return dict(collect_rows(ranking, "player_id", "player_rank"))

    assert players_after(1, {99: 1}) == {99: 1}
    assert players_after(2, dict.fromkeys(range(11), 2)) == dict.fromkeys(range(11), 1)


def _make_match_delivery(object_id, score, league="PL"):
    return delivery(
        object_id, "matches", {"matches": [match(1, 57, 58, score)]}, league
    )
