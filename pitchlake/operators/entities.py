"""The nine entity tables: flat, typed rows that use the source system's ids.

No cleaning happens here. Null ids, duplicates and conflicting attributes are preserved so that the
data quality checks can report them.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pitchlake.functions.scores import declared_winner_value
from pitchlake.operators.documents import (
    FlattenSpec,
    flatten,
    flatten_text,
    parse_for_specs,
)
from pitchlake.operators.listings import (
    HEADERS,
    FLATTEN_SPECS,
    MATCHES,
    REFEREES,
    SCORERS,
    SCORING_PLAYERS,
    SQUAD_PLAYERS,
    STANDINGS,
    TEAMS,
)
from pitchlake.operators.skew import build_lookup_table
from pitchlake.relational import aggregate, with_shuffle_reuse, union_all
from pitchlake.runtime import map_concurrently, materialize, spooled
from pitchlake.sources.inputs import RESOURCES, Staging

MEMBERSHIP_IDS = ("player_id", "team_id", "season_id", "competition_id")

ENTITY_COLUMNS = {
    "int_competitions": tuple(
        name for name in HEADERS.fields if name.startswith("competition_")
    ),
    "int_seasons": tuple(name for name in HEADERS.fields if name.startswith("season_")),
    "int_teams": tuple(TEAMS.fields),
    "int_players": (
        "player_id",
        "player_name",
        "player_dateofbirth",
        "player_nationality",
    ),
    "int_player_team_season": (
        *MEMBERSHIP_IDS,
        "player_section",
        "player_position",
        "player_shirt_number",
        "relationship_source",
    ),
    "int_matches": (
        "competition_id",
        "season_id",
        "match_id",
        "match_date",
        "match_datetime",
        "match_status",
        "match_matchday",
        "match_stage",
        "match_group",
        "home_team_id",
        "away_team_id",
        "match_result",
        "winner_team_id",
        "duration",
        "home_team_score",
        "away_team_score",
    ),
    "int_referees": tuple(REFEREES.fields),
    "int_scorers": tuple(SCORERS.fields),
    "int_standings": tuple(STANDINGS.fields),
}

# The flatten specs that each table is built from.
ENTITY_SPECS = {
    "int_competitions": (HEADERS,),
    "int_seasons": (HEADERS,),
    "int_teams": (TEAMS,),
    "int_players": (SQUAD_PLAYERS, SCORING_PLAYERS),
    "int_player_team_season": (SQUAD_PLAYERS, SCORING_PLAYERS),
    "int_matches": (MATCHES,),
    "int_referees": (REFEREES,),
    "int_scorers": (SCORERS,),
    "int_standings": (STANDINGS,),
}

# Tables with one row per array element, including duplicates. The others are deduplicated.
FLATTENED_ENTITIES = ("int_matches", "int_referees", "int_scorers", "int_standings")

# Dimension-like tables and their natural keys. Uniqueness is not enforced.
ENTITY_IDS = {
    "int_competitions": "competition_id",
    "int_seasons": "season_id",
    "int_teams": "team_id",
    "int_players": "player_id",
}

# Columns derived when a spec lacks them, mapped to their SQL expression and source columns.
_DERIVED_COLUMNS = {
    "match_date": ("date(match_datetime)", ["match_datetime"]),
    "winner_team_id": (
        declared_winner_value("team_id"),
        ["match_result", "home_team_id", "away_team_id"],
    ),
    "player_name": (
        "concat_ws('', first_name, ' ', last_name)",
        ["first_name", "last_name"],
    ),
}


class Entities(ABC):
    """Provides entity tables by name, whether stored or derived from documents.

    Callers specify the columns they need, because Spark cannot prune the fields of a JSON array.
    """

    @abstractmethod
    def rows(self, table: str, *columns: str) -> DataFrame:
        """Return all rows of ``table`` with the given columns (all columns by default)."""

    def combinations(self, table: str, *columns: str) -> DataFrame:
        """Return each combination of ``columns`` at least once, for duplicate-insensitive use."""
        return self.rows(table, *columns)

    def reusable(self, table: str, *columns: str) -> DataFrame:
        """Like :meth:`rows`, for callers that read the result multiple times."""
        return self.rows(table, *columns)

    def labels(self, table: str, *columns: str) -> DataFrame:
        """Return one row per id in ``table``, with the minimum non-null value of each column."""
        id_column = ENTITY_IDS[table]
        min_exprs = (f"min({column}) AS {column}" for column in columns)
        return build_lookup_table(
            self.combinations(table, id_column, *columns), [id_column], *min_exprs
        )


class StoredEntities(Entities):
    """Entity tables backed by existing DataFrames, such as those of a built warehouse."""

    def __init__(self, read_table: Callable[[str], DataFrame]) -> None:
        self._read = read_table

    def rows(self, table: str, *columns: str) -> DataFrame:
        return self._read(table).selectExpr(*(columns or ENTITY_COLUMNS[table]))


class FlattenedEntities(Entities):
    """Entity tables derived on demand from flatten specs."""

    def __init__(
        self, read_spec: Callable[[FlattenSpec, Sequence[str]], DataFrame]
    ) -> None:
        self._read = read_spec

    def rows(self, table: str, *columns: str) -> DataFrame:
        columns = columns or ENTITY_COLUMNS[table]
        if table in FLATTENED_ENTITIES:
            return self._listings(table, columns)[0]
        if table == "int_player_team_season":
            return self._memberships().selectExpr(*columns)
        source_dfs = self._listings(table, ENTITY_COLUMNS[table])
        entity_df = (
            build_players(*source_dfs)
            if table == "int_players"
            else source_dfs[0].distinct()
        )
        return entity_df.selectExpr(*columns)

    def combinations(self, table: str, *columns: str) -> DataFrame:
        only_ids = table == "int_player_team_season" and set(columns) <= set(
            MEMBERSHIP_IDS
        )
        if only_ids or len(ENTITY_SPECS[table]) == 1:
            return union_all(self._listings(table, columns))
        return self.rows(table, *columns)

    def reusable(self, table: str, *columns: str) -> DataFrame:
        return materialize(self.rows(table, *columns))

    def labels(self, table: str, *columns: str) -> DataFrame:
        if table == "int_players":
            return _aggregate_player_labels(
                *self._listings(table, ["player_id", *columns])
            )
        return super().labels(table, *columns)

    def _listings(self, table: str, columns: Sequence[str]) -> list[DataFrame]:
        return [self._read(spec, columns) for spec in ENTITY_SPECS[table]]

    def _memberships(self) -> DataFrame:
        scorer_columns = ["player_section", "player_position", "player_shirt_number"]
        return build_memberships(
            self._read(SQUAD_PLAYERS, [*MEMBERSHIP_IDS, "player_position"]),
            self._read(SCORING_PLAYERS, [*MEMBERSHIP_IDS, *scorer_columns]),
        )


def from_documents(staging: Staging) -> Entities:
    """Return entity tables derived from the staged documents."""

    @cache
    def read_headers() -> DataFrame:
        # Most plans need both competitions and seasons, so share a single scan between them.
        raw_headers_df = flatten_text(staging(HEADERS.resource), HEADERS).distinct()
        return with_shuffle_reuse(raw_headers_df).selectExpr(*HEADERS.conversions())

    def read_spec(spec: FlattenSpec, columns: Sequence[str]) -> DataFrame:
        if spec is HEADERS:
            return read_headers().selectExpr(*columns)
        return extract_rows(staging(spec.resource), spec, columns)

    return FlattenedEntities(read_spec)


@contextmanager
def parsed_once(
    spark: SparkSession, staging: Staging, tables: Iterable[str] = tuple(ENTITY_COLUMNS)
) -> Iterator[Staging]:
    """Yield a staging reader for writing ``tables``, with shared documents parsed only once."""
    specs = [spec for table in tables for spec in ENTITY_SPECS[table]]
    shared_dfs = {}
    for resource in RESOURCES:
        resource_specs = [spec for spec in specs if spec.resource == resource]
        if len(resource_specs) > 1:
            shared_dfs[resource] = parse_for_specs(
                staging(resource), resource_specs, keep=["source_file"]
            )
    with ExitStack() as stack:
        parsed_dfs = map_concurrently(
            spark,
            shared_dfs,
            lambda name: stack.enter_context(spooled(shared_dfs[name])),
        )
        yield lambda resource: (
            parsed_dfs[resource] if resource in parsed_dfs else staging(resource)
        )


def materialize_parsed(
    spark: SparkSession, staging: Staging, resources: Sequence[str]
) -> Staging:
    """Return a staging reader with ``resources`` parsed into scratch tables of spec fields only."""

    def parse_resource(resource: str) -> DataFrame:
        specs = [spec for spec in FLATTEN_SPECS if spec.resource == resource]
        return materialize(parse_for_specs(staging(resource), specs))

    parsed_dfs = map_concurrently(spark, resources, parse_resource)
    return lambda resource: (
        parsed_dfs[resource] if resource in parsed_dfs else staging(resource)
    )


def materialize_entities(
    spark: SparkSession, staging: Staging, tables: Collection[str]
) -> Entities:
    """Materialize ``tables`` as scratch tables, for callers that read them multiple times."""
    with parsed_once(spark, staging, tables) as parsed_staging:
        entities = from_documents(parsed_staging)
        materialized_dfs = map_concurrently(
            spark, tables, lambda table: materialize(entities.rows(table))
        )
    return StoredEntities(materialized_dfs.__getitem__)


def extract_rows(
    documents: DataFrame, spec: FlattenSpec, columns: Sequence[str]
) -> DataFrame:
    """Extract the rows of ``spec``. Columns may be spec fields, derived or from ``documents``."""
    required_columns = []
    for column in columns:
        required_columns += (
            _DERIVED_COLUMNS[column][1]
            if column in _DERIVED_COLUMNS.keys() - spec.fields
            else [column]
        )
    pruned_spec = spec.only(
        *(column for column in spec.fields if column in required_columns)
    )
    passthrough_columns = [
        column for column in required_columns if column not in spec.fields
    ]
    return _select_derived(
        flatten(documents, pruned_spec, passthrough_columns), columns
    )


def get_available_columns(table: str, spec: FlattenSpec) -> list[str]:
    """Return the columns of an entity table that can be read or derived from one of its specs."""
    return [
        name
        for name in ENTITY_COLUMNS[table]
        if name in spec.fields or name in _DERIVED_COLUMNS
    ]


def _select_derived(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from flattened rows, deriving any that are missing."""
    existing_columns = df.columns
    return df.selectExpr(
        *(
            (
                name
                if name in existing_columns
                else f"{_DERIVED_COLUMNS[name][0]} AS {name}"
            )
            for name in columns
        )
    )


def build_players(squad_players: DataFrame, scoring_players: DataFrame) -> DataFrame:
    """Return the distinct squad players, plus the distinct scorers whose id is not in any squad.

    Null ids never match, so scorers with a null id are included. Each source is scanned once.
    """
    players_df = with_shuffle_reuse(
        _union_player_sources(squad_players, scoring_players)
    )
    squad_ids = build_lookup_table(
        players_df.filter("in_squad"), ["player_id AS squad_id"], "count(*)"
    )
    is_superseded = expr("player_id = squad_id AND NOT in_squad")
    return players_df.join(squad_ids, is_superseded, "left_anti").drop("in_squad")


def _aggregate_player_labels(
    squad_players: DataFrame, scoring_players: DataFrame
) -> DataFrame:
    """Return the per-id minimums of :func:`build_players`, aggregating to avoid its join."""
    min_exprs = (
        f"if(max(in_squad), min({label}) FILTER (WHERE in_squad), min({label})) AS {label}"
        for label in squad_players.columns
        if label != "player_id"
    )
    return build_lookup_table(
        _union_player_sources(squad_players, scoring_players), ["player_id"], *min_exprs
    )


def _union_player_sources(
    squad_players: DataFrame, scoring_players: DataFrame
) -> DataFrame:
    """Union and deduplicate both sources, adding an ``in_squad`` flag."""
    combined_df = squad_players.selectExpr("*", "true AS in_squad").unionByName(
        scoring_players.selectExpr("*", "false AS in_squad")
    )
    return aggregate(combined_df, squad_players.columns, "max(in_squad) AS in_squad")


def build_memberships(
    squad_players: DataFrame, scoring_players: DataFrame
) -> DataFrame:
    """Build player-team memberships per season and competition from squads and scorer lists.

    Position comes from the squad, falling back to the scorer; section and shirt number come from
    scorers only. A membership with conflicting attributes in a source gets one row per combination.
    One with a null id cannot be matched to either source and gets one row with null attributes.

    This takes a single aggregation. Each collected set holds only the distinct attribute values of
    one membership, regardless of how many duplicates the input has.
    """
    ids_not_null = " AND ".join(f"{column} IS NOT NULL" for column in MEMBERSHIP_IDS)
    squads = squad_players.selectExpr(
        *MEMBERSHIP_IDS, f"if({ids_not_null}, struct(player_position), NULL) AS squad"
    )
    scorer_struct = "struct(player_section, player_position, player_shirt_number)"
    scorers = scoring_players.selectExpr(
        *MEMBERSHIP_IDS, f"if({ids_not_null}, {scorer_struct}, NULL) AS scorer"
    )
    source_expr = """CASE
        WHEN squad IS NOT NULL THEN if(scorer IS NULL, 'squad', 'both')
        WHEN scorer IS NOT NULL THEN 'scorers'
    END"""
    return (
        aggregate(
            squads.unionByName(scorers, allowMissingColumns=True),
            MEMBERSHIP_IDS,
            "collect_set(squad) AS squads",
            "collect_set(scorer) AS scorers",
        )
        .selectExpr(*MEMBERSHIP_IDS, "scorers", "explode_outer(squads) AS squad")
        .selectExpr(*MEMBERSHIP_IDS, "squad", "explode_outer(scorers) AS scorer")
        .selectExpr(
            *MEMBERSHIP_IDS,
            "scorer.player_section",
            "coalesce(squad.player_position, scorer.player_position) AS player_position",
            "scorer.player_shirt_number",
            f"{source_expr} AS relationship_source",
        )
    )
