"""Track changes between document versions, since staging retains only the latest version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pitchlake.operators.deliveries import to_staging_rows, filter_loadable
from pitchlake.operators.documents import flatten, flatten_text, parse_for_specs
from pitchlake.operators.listings import MATCHES, TEAMS
from pitchlake.operators.skew import with_lag_lead
from pitchlake.relational import aggregate, join_nulls_equal, get_latest_records
from pitchlake.runtime import materialize

MERGED_MATCH = MATCHES.only(
    "match_id",
    "competition_id",
    "season_id",
    "match_datetime",
    "match_status",
    "home_team_id",
    "away_team_id",
    "match_result",
    "home_team_score",
    "away_team_score",
)

# Match columns tracked by the change feed, keyed by their name in the feed.
_TRACKED_COLUMNS = {
    "status": "match_status",
    "kickoff": "match_datetime",
    "home_score": "home_team_score",
    "away_score": "away_team_score",
}


def get_latest_matches(documents: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest record per match id, by ``order_by`` and then position in the document.

    Values are cast after deduplication, so invalid values in superseded records don't fail the job.
    """
    matches_df = flatten_text(documents, MERGED_MATCH, keep=order_by).filter(
        "match_id IS NOT NULL"
    )
    latest_df = get_latest_records(
        matches_df, ["bigint(match_id)"], [*order_by, "element_index"]
    )
    return latest_df.selectExpr(*MERGED_MATCH.conversions())


def get_match_upserts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the new or changed matches in ``incoming_df``, with a ``merge_action`` column."""
    row_struct = f"struct({', '.join(MERGED_MATCH.fields)})"
    action_expr = "if(stored IS NULL, 'inserted', 'updated') AS merge_action"
    return (
        incoming_df.join(
            existing_df.selectExpr("match_id", f"{row_struct} AS stored"),
            "match_id",
            "left",
        )
        .filter(f"NOT stored <=> {row_struct}")
        .selectExpr(*MERGED_MATCH.fields, action_expr)
    )


def build_match_changelog(staged_df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the matches each delivery added, removed or modified since the previous version.

    The staged document is a source file's first version. Each version is parsed once, and only the
    version ids are sorted. A version's matches serve as the new state for its own id and as the
    old state for the next id.
    """
    documents = (
        filter_loadable(deliveries, "matches")
        .selectExpr("source_file", "object_id", "raw_data")
        .unionByName(
            staged_df.selectExpr("source_file", "bigint(NULL) AS object_id", "raw_data")
        )
    )
    tracked_spec = MATCHES.only("match_id", *_TRACKED_COLUMNS.values())
    versions = materialize(
        parse_for_specs(documents, [tracked_spec], keep=["source_file", "object_id"])
    )
    next_version_ids = with_lag_lead(
        versions.selectExpr("source_file", "object_id").distinct(),
        by=["source_file"],
        slice_by="struct(shiftright(object_id, 16))",
        item=["object_id"],
    ).selectExpr("source_file", "object_id", "next.object_id AS next_id")

    matches_df = (
        flatten_text(versions, tracked_spec, keep=["source_file", "object_id"])
        .filter("match_id IS NOT NULL")
        .selectExpr(
            "source_file", "object_id", "element_index", *tracked_spec.conversions()
        )
    )
    matches_with_next_id = join_nulls_equal(
        matches_df, next_version_ids, ["source_file", "object_id"], "inner"
    )
    states_df = matches_with_next_id.selectExpr(
        "source_file",
        "match_id",
        "element_index",
        f"struct({', '.join(_TRACKED_COLUMNS.values())}) AS state",
        "stack(2, object_id, true, next_id, false) AS (compared_in, is_new)",
    )
    state_pairs_df = aggregate(
        states_df.filter("compared_in IS NOT NULL"),
        ["compared_in AS object_id", "match_id", "source_file"],
        "max_by(state, element_index) FILTER (WHERE NOT is_new) AS old",
        "max_by(state, element_index) FILTER (WHERE is_new) AS new",
    )
    change_type = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'modified' END"
    return state_pairs_df.filter("NOT old <=> new").selectExpr(
        "object_id",
        "match_id",
        "source_file",
        f"{change_type} AS change_type",
        *(
            f"{side}.{column} AS {side}_{name}"
            for name, column in _TRACKED_COLUMNS.items()
            for side in ("old", "new")
        ),
    )


def build_team_history(staged_df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 history of team names and venues, versioned by observation time.

    If documents conflict at the same timestamp, the maximum (name, venue) pair is used.
    """
    documents = staged_df.unionByName(
        to_staging_rows(filter_loadable(deliveries, "teams"))
    )
    teams_df = flatten(
        documents,
        TEAMS.only("team_id", "team_name", "team_venue"),
        keep=["ingestion_timestamp"],
    )
    observations = aggregate(
        teams_df.filter("team_id IS NOT NULL"),
        ["team_id", "ingestion_timestamp AS seen_at"],
        "max(struct(team_name, team_venue)) AS state",
    )
    changes = (
        with_lag_lead(observations, ["team_id"], "date(seen_at)", ["seen_at", "state"])
        .filter("NOT previous.state <=> state")
        .selectExpr("team_id", "seen_at", "state")
    )
    return with_lag_lead(changes, ["team_id"], "date(seen_at)", ["seen_at"]).selectExpr(
        "team_id",
        "int(position) AS version_number",
        "state.*",
        "seen_at AS valid_from",
        "next.seen_at AS valid_to",
        "next IS NULL AS is_current",
    )
