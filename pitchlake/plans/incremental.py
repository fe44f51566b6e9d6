"""Incrementally update the entity tables, and optionally the marts, from changed documents only.

Changes propagate as *deltas*: each row whose count changed, with the signed difference in ``gain``.

* Four entity tables have one row per array element. Each row is stored with its source file, so a
  new version of a document replaces exactly the rows of the previous version.
* The other five combine many documents. Each has a ``sightings`` table that counts how often a
  row occurs in the documents. Only the ids whose counts changed are recomputed.
* A mart is recomputed only for the input rows that changed or whose dimension rows changed.

Every table is keyed by its lookup columns, and the result equals a full rebuild. Staging and all
these tables share one store and therefore one commit, so no other job may load into that directory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from pitchlake.operators.deliveries import IS_ACCEPTED
from pitchlake.operators.documents import FlattenSpec
from pitchlake.operators.entities import (
    ENTITY_COLUMNS,
    ENTITY_SPECS,
    FLATTENED_ENTITIES,
    FlattenedEntities,
    get_available_columns,
    extract_rows,
    parsed_once,
)
from pitchlake.operators.gains import (
    change_report,
    compute_deltas,
    sum_deltas,
    with_copies,
)
from pitchlake.operators.marts import MARTS, define_table
from pitchlake.operators.sieve import filter_by_hashes
from pitchlake.plans.staging import (
    SOURCE_FILE_KEY,
    new_deliveries,
    open_staging,
    stage_deliveries,
    get_staging_tables,
)
from pitchlake.plans.warehouse import (
    BUILD_STAGES,
    MART_TABLES,
    TABLES,
    stored_name,
    warehouse_entities,
    warehouse_tables,
)
from pitchlake.relational import union_all
from pitchlake.runtime import map_concurrently, materialize, run_concurrently
from pitchlake.sources.inputs import Staging, staging_table
from pitchlake.sources.store import Key, TableStore

# The entity tables that combine multiple documents, and the key by which each is recomputed.
_COMBINED_ENTITY_KEYS = {
    "int_competitions": Key(["competition_id"]),
    "int_seasons": Key(["season_id"]),
    "int_teams": Key(["team_id"]),
    "int_players": Key(["player_id"]),
    "int_player_team_season": Key(["team_id", "season_id"]),
}

_MART_KEYS = {
    "dim_competitions": Key(["competition_id"]),
    "dim_seasons": Key(["season_id"]),
    "dim_teams": Key(["team_id"]),
    "dim_players": Key(["player_id"]),
    "bridge_player_team_season": Key(["player_team_season_key"]),
    "fct_matches": Key(["match_id"]),
    "fct_scorers": Key(["player_key", "team_key", "season_key"]),
    "fct_standings": Key(["team_key", "season_key"]),
    "fct_team_matches": Key(["match_id"]),
}


def open_entities(
    spark: SparkSession, store_dir: str, initial: Staging | None = None
) -> TableStore:
    """Open the store. On first use, seed staging from ``initial`` and parse all of it.

    This also converts a warehouse that a full build wrote to ``store_dir`` to incremental updates.
    """
    store = open_staging(spark, store_dir, initial)
    if all(store.key_of(stored_name(table)) for table in ENTITY_COLUMNS):
        return store

    def build_entity_table(table: str) -> None:
        if table in FLATTENED_ENTITIES:
            store.replace(
                stored_name(table),
                _extract_document_rows(table, parsed),
                SOURCE_FILE_KEY,
            )
            return
        counts = sum_deltas(_extract_source_rows(table, parsed, 1))
        stored_counts = store.replace(
            f"sightings/{table}", counts, _COMBINED_ENTITY_KEYS[table]
        )
        store.replace(
            stored_name(table),
            _derive_entity_rows(table, stored_counts),
            _COMBINED_ENTITY_KEYS[table],
        )

    with parsed_once(spark, get_staging_tables(store)) as parsed:
        map_concurrently(spark, ENTITY_COLUMNS, build_entity_table)
    store.commit()
    return store


def open_marts(
    spark: SparkSession, store_dir: str, initial: Staging | None = None
) -> TableStore:
    """Like :func:`open_entities`, but also set up the marts for incremental updates."""
    store = open_entities(spark, store_dir, initial)
    if _has_marts(store):
        return store

    def build_mart(table: str) -> None:
        mart_df = define_table(
            spark, table, warehouse_entities(store), warehouse_tables(store)
        )
        store.replace(stored_name(table), mart_df, _MART_KEYS.get(table))

    for stage in BUILD_STAGES:
        map_concurrently(
            spark, (table for table in stage if table in MART_TABLES), build_mart
        )
    store.commit()
    return store


def refresh_entities(store: TableStore, deliveries: DataFrame) -> DataFrame:
    """Apply new deliveries, commit, and return a change report for the entity tables.

    Changes are detected by delivery id, so a document with an older timestamp is still picked up.
    """
    return _refresh(store, deliveries, tuple(ENTITY_COLUMNS))


def refresh_marts(store: TableStore, deliveries: DataFrame) -> DataFrame:
    """Like :func:`refresh_entities`, but report on the marts. Requires :func:`open_marts`."""
    return _refresh(store, deliveries, MART_TABLES)


def _has_marts(store: TableStore) -> bool:
    return all(store.key_of(stored_name(table)) for table in _MART_KEYS)


def _refresh(
    store: TableStore, deliveries: DataFrame, report_tables: Sequence[str]
) -> DataFrame:
    spark, has_marts = store.spark, _has_marts(store)
    required_tables = TABLES if has_marts else report_tables
    before = {table: warehouse_tables(store)(table) for table in required_tables}
    with new_deliveries(store, deliveries) as deduplicated:
        deltas = _update_entities(store, deduplicated)
    for stage in BUILD_STAGES[1:] if has_marts else ():
        deltas |= map_concurrently(
            spark, stage, lambda table: _update_mart(store, table, before, deltas)
        )
    store.commit()
    return change_report({table: before[table] for table in report_tables}, deltas)


def _update_entities(store: TableStore, deliveries: DataFrame) -> dict[str, DataFrame]:
    """Stage deduplicated deliveries, replace their entity rows, and return each table's deltas."""
    spark = store.spark

    def get_incoming(resource: str) -> DataFrame:
        return deliveries.filter(f"{IS_ACCEPTED} AND resource = '{resource}'")

    def get_superseded(resource: str) -> DataFrame:
        return store.lookup(
            staging_table(resource), get_incoming(resource).select("source_file")
        )

    def update_table(table: str) -> DataFrame:
        if table in FLATTENED_ENTITIES:
            source_files = get_incoming(ENTITY_SPECS[table][0].resource).select(
                "source_file"
            )
            return _replace_rows(
                store, table, source_files, _extract_document_rows(table, new)
            )
        counts_table = f"sightings/{table}"
        key = _COMBINED_ENTITY_KEYS[table]
        count_deltas = materialize(
            sum_deltas(
                _extract_source_rows(table, new, 1),
                _extract_source_rows(table, old, -1),
            )
        )
        changed_ids = count_deltas.select(key.columns).distinct()
        counts = sum_deltas(
            store.lookup(counts_table, changed_ids, sieve=True), count_deltas
        )
        stored_counts = store.swap(counts_table, changed_ids, counts, key)
        return _replace_rows(
            store, table, changed_ids, _derive_entity_rows(table, stored_counts)
        )

    superseded = map_concurrently(spark, ("scorers", "teams"), get_superseded)
    with parsed_once(spark, superseded.get, _COMBINED_ENTITY_KEYS) as old, parsed_once(
        spark, get_incoming
    ) as new:
        deltas, _ = run_concurrently(
            spark,
            lambda: map_concurrently(spark, ENTITY_COLUMNS, update_table),
            lambda: stage_deliveries(store, deliveries),
        )
    return deltas


def _extract_document_rows(table: str, documents: Staging) -> DataFrame:
    (spec,) = ENTITY_SPECS[table]
    return extract_rows(
        documents(spec.resource), spec, [*ENTITY_COLUMNS[table], "source_file"]
    )


def _extract_source_rows(table: str, documents: Staging, delta: int) -> DataFrame:
    """Extract a combined table's source rows, each tagged with its spec name in ``listing``."""
    source_dfs = (
        extract_rows(
            documents(spec.resource), spec, get_available_columns(table, spec)
        ).selectExpr("*", f"'{spec.name}' AS listing", f"{delta}L AS gain")
        for spec in ENTITY_SPECS[table]
    )
    return union_all(source_dfs, fill=True)


def _derive_entity_rows(table: str, source_counts: DataFrame) -> DataFrame:
    def read_source_rows(spec: FlattenSpec, columns: Sequence[str]) -> DataFrame:
        return source_counts.filter(f"listing = '{spec.name}'").select(*columns)

    return FlattenedEntities(read_source_rows).rows(table)


def _replace_rows(
    store: TableStore, table: str, keys: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Replace the rows matching ``keys`` with ``new_rows`` and return the deltas."""
    name = stored_name(table)
    removed = store.lookup(name, keys, sieve=True)
    added = store.swap(name, keys, new_rows, store.key_of(name))
    return materialize(
        compute_deltas(removed.drop("source_file"), added.drop("source_file"))
    )


def _update_mart(
    store: TableStore,
    table: str,
    before: Mapping[str, DataFrame],
    deltas: Mapping[str, DataFrame],
) -> DataFrame:
    """Build the mart from the affected input rows, before and after, and apply the difference.

    An input row is affected if it changed, or if a dimension row it references changed in a column
    the mart reads. Rows are matched by hash; false positives from collisions cancel out.
    """
    mart = MARTS[table]
    source, *dimensions = mart.needs
    row_hash = f"xxhash64({', '.join(before[source].columns)})"
    hash_dfs, hash_exprs = [deltas[source].selectExpr(f"{row_hash} AS hash")], [
        row_hash
    ]
    for dimension in deltas.keys() & dimensions:
        key_columns = before[dimension].columns[:2]
        labels = [label for label in mart.labels if label in before[dimension].columns]
        dimension_deltas = sum_deltas(
            deltas[dimension].select(*key_columns, *labels, "gain")
        )
        for name in key_columns:
            if foreign_keys := [
                column for column in before[source].columns if column.endswith(name)
            ]:
                hash_dfs.append(
                    dimension_deltas.selectExpr(f"xxhash64('{name}', {name}) AS hash")
                )
                hash_exprs += [
                    f"xxhash64('{name}', {foreign_key})" for foreign_key in foreign_keys
                ]
    changed_hashes = materialize(union_all(hash_dfs))

    old, new = (
        mart.build(
            filter_by_hashes(read_table(source), changed_hashes, *hash_exprs),
            *map(read_table, dimensions),
        )
        for read_table in (before.__getitem__, warehouse_tables(store))
    )
    mart_deltas = materialize(compute_deltas(old, new))
    name, key = stored_name(table), _MART_KEYS[table]
    # Inserts are appended. Existing rows are rewritten only for keys that have a deletion.
    deletions = mart_deltas.filter("gain < 0")
    keys = materialize(deletions.select(key.columns).distinct())
    remaining = sum_deltas(
        store.lookup(name, keys, sieve=True).selectExpr("*", "1L AS gain"), deletions
    )
    store.swap(
        name,
        keys,
        with_copies(remaining.unionByName(mart_deltas.filter("gain > 0"))),
        key,
    )
    return mart_deltas
