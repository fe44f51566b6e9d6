"""Networks of teams that are connected by shared players."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchlake.operators.components import connected_components
from pitchlake.operators.entities import Entities
from pitchlake.operators.skew import build_lookup_table
from pitchlake.relational import aggregate, union_all
from pitchlake.runtime import materialize

# No real career spans more teams. A player id above this is a placeholder and may be in most teams.
MAX_CAREER_TEAMS = 32
# Maximum number of salt buckets used to spread one such hot key across tasks.
MAX_SLICES = 64


def club_networks(
    entities: Entities, career_teams: int = MAX_CAREER_TEAMS
) -> DataFrame:
    """Return each team's network, identified by its smallest team id, and direct link count.

    For connectivity it is enough to link each of a player's teams to the one with the smallest id.
    ``career_teams`` only selects between two exact strategies for counting direct links.
    """
    player_teams = entities.combinations(
        "int_player_team_season", "player_id", "team_id"
    )
    player_teams = player_teams.dropna().distinct()
    careers = build_lookup_table(
        player_teams, ["player_id"], "min(team_id) AS first_team", "count(*) AS teams"
    )
    memberships = materialize(player_teams.join(careers, "player_id"))

    edges = memberships.selectExpr("team_id AS node", "first_team AS neighbour")
    nodes = _count_linked_teams(memberships, career_teams).withColumnRenamed(
        "team_id", "node"
    )
    team_components = materialize(connected_components(nodes, edges))
    networks = build_lookup_table(
        team_components,
        ["component"],
        "min(node) AS network_id",
        "count(*) AS network_size",
    )
    return team_components.join(networks, "component").selectExpr(
        "node AS team_id", "network_id", "network_size", "linked_teams"
    )


def _count_linked_teams(memberships: DataFrame, career_teams: int) -> DataFrame:
    """Return the exact number of other teams that share a player with each team.

    Players with few teams use a self-join, which yields at most ``career_teams`` rows per
    membership. Players with more teams are hot keys and are counted with bitmaps instead.
    """
    regular_memberships = memberships.filter(f"teams BETWEEN 2 AND {career_teams:d}")
    other_teams = regular_memberships.selectExpr("player_id", "team_id AS other")
    direct_links = (
        regular_memberships.join(other_teams, "player_id")
        .select("team_id", "other")
        .filter("team_id != other")
    )
    direct_links = direct_links.distinct()
    link_counts = [memberships.selectExpr("team_id", "0L AS reached")]

    skewed_memberships = memberships.filter(f"teams > {career_teams:d}").select(
        "player_id", "team_id"
    )
    if not skewed_memberships.isEmpty():
        link_counts.append(_count_linked_teams_by_bitmap(skewed_memberships))
        skewed_other_teams = skewed_memberships.toDF("player_id", "other")
        counted_links = direct_links.join(skewed_memberships, "team_id").join(
            skewed_other_teams, skewed_other_teams.columns, "left_semi"
        )
        direct_links = direct_links.join(
            counted_links, direct_links.columns, "left_anti"
        )

    link_counts.append(direct_links.selectExpr("team_id", "1L AS reached"))
    return aggregate(
        union_all(link_counts), ["team_id"], "sum(reached) AS linked_teams"
    )


def _count_linked_teams_by_bitmap(memberships: DataFrame) -> DataFrame:
    """Count the other teams that share a player with each team, returned as ``reached``.

    A player's teams are stored as one bitmap per bucket of 32,768 teams, and a team's links are the
    union of its players' bitmaps. The union is computed once per group of identical rosters.
    """
    index_expr = "monotonically_increasing_id() + 1 AS n"
    roster_groups = materialize(
        _group_teams_by_roster(memberships).selectExpr("*", index_expr)
    )
    indexed_memberships = materialize(memberships.join(roster_groups, "team_id"))
    bitmaps = aggregate(
        indexed_memberships,
        ["player_id", "bitmap_bucket_number(n) AS block"],
        "bitmap_construct_agg(bitmap_bit_position(n)) AS teams",
    )
    # Salt the join: hash each player's roster groups into buckets and replicate the bitmaps to each.
    num_partitions = int(
        memberships.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_salts = min(num_partitions, MAX_SLICES)
    join_keys = ["player_id", "slice"]
    replicated_bitmaps = bitmaps.selectExpr(
        "*", f"explode(sequence(0L, {num_salts - 1})) AS slice"
    )
    salted_rosters = indexed_memberships.filter("team_id = circle").selectExpr(
        "circle", "player_id", f"pmod(xxhash64(circle), {num_salts}) AS slice"
    )
    roster_bitmaps = salted_rosters.repartition(num_partitions, *join_keys).join(
        replicated_bitmaps, join_keys
    )
    bucket_counts = aggregate(
        roster_bitmaps,
        ["circle", "block"],
        "bitmap_count(bitmap_or_agg(teams)) AS teams",
    )
    link_counts = build_lookup_table(
        bucket_counts, ["circle"], "sum(teams) - 1 AS reached"
    )
    return roster_groups.join(link_counts, "circle").selectExpr("team_id", "reached")


def _group_teams_by_roster(memberships: DataFrame) -> DataFrame:
    """Map each ``team_id`` to ``circle``, the smallest id among teams with the same roster.

    Rosters are compared by a 128-bit fingerprint to avoid collecting the player sets.
    """
    hash_exprs = ", ".join(f"bit_xor(xxhash64({seed}, player_id))" for seed in (1, 2))
    fingerprints = aggregate(
        memberships, ["team_id"], f"array({hash_exprs}) AS fingerprint"
    )
    roster_groups = build_lookup_table(
        fingerprints, ["fingerprint"], "min(team_id) AS circle"
    )
    return fingerprints.join(roster_groups, "fingerprint").drop("fingerprint")
