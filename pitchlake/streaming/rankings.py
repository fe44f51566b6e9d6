"""Incrementally maintain league tables and top scorers from a stream of documents.

Each document is a full snapshot of a season, and a new version supersedes the previous one, so a
running aggregate over the stream would be incorrect. Instead, the entries of each document's latest
valid version are stored, and each batch recomputes only the affected competitions and seasons.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pitchlake.analytics.players import as_doubles, rank_contributors
from pitchlake.functions.scores import IS_PLAYED, RECORD_POINTS, SIDE_RECORD
from pitchlake.operators.deliveries import IS_ACCEPTED
from pitchlake.operators.documents import FlattenSpec, flatten_leniently
from pitchlake.operators.labels import COMPETITION_SEASON_KEY
from pitchlake.operators.listings import MATCHES, SCORERS
from pitchlake.operators.sides import SCORE_COLUMNS, TEAM_COLUMNS, team_sides
from pitchlake.plans.staging import SOURCE_FILE_KEY, new_deliveries, record_arrivals
from pitchlake.relational import aggregate
from pitchlake.runtime import cached, materialize, run_concurrently
from pitchlake.sources.store import Key, TableStore
from pitchlake.streaming.runner import drain

ENTRIES_TABLE = "entries"
# Per source file: the competition seasons (``editions``) of its entries, and whether its latest
# version failed type conversion (``flawed``).
DOCUMENTS_TABLE = "documents"

_RANKING_KEY = Key([*COMPETITION_SEASON_KEY])
_RANKING_FILE_KEY = Key(
    [*COMPETITION_SEASON_KEY, "source_file"], placed_by=len(COMPETITION_SEASON_KEY)
)


class UnconvertibleValueError(ValueError):
    """The latest version of a document contains a value that cannot be cast to its target type."""


@dataclass(frozen=True)
class LiveRanking:
    """A stored table that ``summarise`` computes from a listing's ``columns``, per competition season."""

    name: str
    listing: FlattenSpec
    columns: Sequence[str]
    summarise: Callable[[DataFrame], DataFrame]

    def follow(self, deliveries: DataFrame, output_dir: str) -> DataFrame:
        """Process all available input from the ``deliveries`` stream and return the stored table.

        A version that fails type conversion is not published; the document's last valid entries
        are retained. An error is raised only if that version is still the latest at the end, since
        failing earlier would block the stream before a correction could arrive.
        """
        resource_deliveries = deliveries.filter(f"resource = '{self.listing.resource}'")
        store = drain(resource_deliveries, output_dir, self.apply, creates=self.name)
        (invalid_file,) = (
            store.read(DOCUMENTS_TABLE)
            .filter("flawed")
            .selectExpr("min(source_file)")
            .first()
        )
        if invalid_file is not None:
            raise UnconvertibleValueError(
                f"{invalid_file} has a value that does not convert."
            )
        return store.read(self.name)

    def apply(self, store: TableStore, deliveries: DataFrame) -> None:
        """Update the entries and ranking tables from one micro-batch of the listing's resource."""
        non_string_columns = [
            name
            for name, field in self.listing.fields.items()
            if field.type != "string"
        ]
        listing = self.listing.only(*self.columns, *non_string_columns)
        with new_deliveries(store, deliveries) as resolved_deliveries:
            documents = resolved_deliveries.filter(IS_ACCEPTED)
            with cached(
                flatten_leniently(documents, listing, keep=["source_file"])
            ) as entries:
                run_concurrently(
                    store.spark,
                    lambda: self._take(store, documents.select("source_file"), entries),
                    lambda: record_arrivals(store, documents),
                )

    def _take(self, store: TableStore, files: DataFrame, entries: DataFrame) -> None:
        """Replace the stored entries of ``files`` with no cast failures and recompute their rankings."""
        keys_not_null = " AND ".join(
            f"{column} IS NOT NULL" for column in COMPETITION_SEASON_KEY
        )
        versions = aggregate(
            entries.unionByName(files, allowMissingColumns=True),
            ["source_file"],
            "max(unconvertible) IS TRUE AS flawed",
            f"collect_set(struct({', '.join(COMPETITION_SEASON_KEY)})) FILTER (WHERE {keys_not_null}) AS editions",
        )
        stored_versions = (
            store.lookup(DOCUMENTS_TABLE, files)
            if DOCUMENTS_TABLE in store
            else versions.limit(0)
        )
        previous_seasons = stored_versions.selectExpr(
            "source_file", "editions AS earlier"
        )
        versions = materialize(versions.join(previous_seasons, "source_file", "left"))
        valid_versions = versions.filter("NOT flawed")

        affected_seasons_expr = (
            "inline(array_union(editions, coalesce(earlier, editions)))"
        )
        keys = valid_versions.selectExpr(affected_seasons_expr, "source_file")
        valid_entries = entries.dropna(subset=COMPETITION_SEASON_KEY).join(
            valid_versions, "source_file", "left_semi"
        )
        store.swap(
            ENTRIES_TABLE,
            keys,
            valid_entries.select(*keys.columns, *self.columns),
            _RANKING_FILE_KEY,
        )

        affected_seasons = keys.select(*COMPETITION_SEASON_KEY).distinct()
        ranking = self.summarise(store.lookup(ENTRIES_TABLE, affected_seasons))
        published_seasons_expr = "if(flawed, earlier, editions) AS editions"
        document_updates = versions.selectExpr(
            "source_file", "flawed", published_seasons_expr
        )
        run_concurrently(
            store.spark,
            lambda: store.swap(self.name, affected_seasons, ranking, _RANKING_KEY),
            lambda: store.upsert(DOCUMENTS_TABLE, document_updates, SOURCE_FILE_KEY),
        )


def _build_league_table(matches: DataFrame) -> DataFrame:
    records = aggregate(
        team_sides(matches.filter(IS_PLAYED)),
        [*COMPETITION_SEASON_KEY, "team_id"],
        *SIDE_RECORD,
    )
    return records.selectExpr("*", f"{RECORD_POINTS} AS points")


def _rank_top_scorers(scorers: DataFrame) -> DataFrame:
    top_scorers = rank_contributors(scorers, 10, "goals", "assists")
    return top_scorers.selectExpr(
        *COMPETITION_SEASON_KEY,
        "player_id",
        *as_doubles("goals", "assists"),
        "player_rank",
    )


LEAGUE_TABLES = LiveRanking(
    "league_tables", MATCHES, TEAM_COLUMNS + SCORE_COLUMNS, _build_league_table
)
TOP_SCORERS = LiveRanking(
    "top_scorers", SCORERS, ("player_id", "goals", "assists"), _rank_top_scorers
)
