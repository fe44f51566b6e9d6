"""Tests for reading and writing the JSON directory tree. Malformed payloads are synthetic."""

import pytest

from pitchlake.plans.staging import QUARANTINE_TABLE, load_deliveries, open_staging
from pitchlake.sources.object_tree import (
    read_as_deliveries,
    read_objects,
    write_objects,
)
from tests.datasets import key_of, staged
from tests.support import assert_same_rows, collect_rows, create_staging_df


def test_documents_round_trip_byte_for_byte(spark, tmp_path):
    payloads = {"matches": '{\r\n "é": "😀"\n}\n', "Matches": "{} x", "odds": "null"}
    root = tmp_path / "a tree"
    write_objects(
        create_staging_df(
            spark, [staged(name, text) for name, text in payloads.items()]
        ),
        root,
    )
    assert (root / key_of("matches")).read_bytes() == payloads["matches"].encode()
    assert_same_rows(
        collect_rows(read_objects(spark, root)),
        [
            (
                key_of(name),
                "PL",
                2024,
                name,
                len(text.encode()),
                text,
                name != "Matches",
            )
            for name, text in payloads.items()
        ],
    )


def test_only_incoming_keys_are_overwritten(spark, tmp_path):
    write_objects(
        create_staging_df(spark, [staged("teams", "1"), staged("matches", "1")]),
        tmp_path,
    )
    write_objects(create_staging_df(spark, [staged("teams", "2")]), tmp_path.as_uri())
    stored_rows = collect_rows(read_objects(spark, tmp_path), "resource", "raw_data")
    assert_same_rows(stored_rows, [("teams", "2"), ("matches", "1")])


def test_rejects_path_traversal_in_object_key(spark, tmp_path):
    with pytest.raises(Exception, match="Not an object key"):
        write_objects(
            create_staging_df(spark, [staged("teams", "1", league="..")]),
            tmp_path / "tree",
        )
    assert not list(tmp_path.rglob("*.json"))


def test_files_with_invalid_keys_have_null_metadata(spark, tmp_path):
    path = tmp_path / "PL" / "2024" / "CL_teams_2024.json"
    path.parent.mkdir(parents=True)
    path.write_bytes(b'"\xff"')
    actual = collect_rows(
        read_objects(spark, tmp_path), "source_file", "league", "season", "is_valid"
    )
    assert actual == [("PL/2024/CL_teams_2024.json", None, None, False)]


def test_empty_object_tree_returns_no_rows(spark, tmp_path):
    write_objects(create_staging_df(spark, []), tmp_path / "tree")
    assert collect_rows(read_objects(spark, tmp_path / "tree")) == []


def test_loads_object_tree_into_staging(spark, tmp_path):
    files = [staged("teams", "[1]"), staged("matches", "[1"), staged("odds", "[1]")]
    write_objects(create_staging_df(spark, files), tmp_path / "tree")
    store = open_staging(spark, tmp_path / "staging")
    load_deliveries(store, read_as_deliveries(spark, tmp_path / "tree"))
    assert collect_rows(store.read("teams_raw"), "source_file", "raw_data") == [
        (key_of("teams"), "[1]")
    ]
    assert_same_rows(
        collect_rows(store.read(QUARANTINE_TABLE), "resource"),
        [("matches",), ("odds",)],
    )
