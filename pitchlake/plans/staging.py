"""Load documents into the four staging tables.

The store also holds ``quarantine`` (rejected deliveries with their reasons) and ``arrivals``
(which delivery each staged document came from). All six tables are updated in one commit.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitchlake.operators.coverage import staged_digests, staged_index
from pitchlake.operators.deliveries import (
    IS_ACCEPTED,
    DOCUMENT_KEY,
    KEY_GROUP,
    KNOWN_RESOURCE,
    IS_REJECTED,
    to_staging_rows,
    filter_rejected,
    deduplicate_deliveries,
    with_reject_reasons,
)
from pitchlake.quality.checks import CHECK_ID, find_failing_groups
from pitchlake.quality.declared import staging_checks
from pitchlake.relational import literal_rows, union_all
from pitchlake.runtime import cached, materialize, run_concurrently, spooled
from pitchlake.sources.inputs import RESOURCES, STAGING_SCHEMA, Staging, staging_table
from pitchlake.sources.object_tree import read_as_deliveries
from pitchlake.sources.store import Key, TableStore

QUARANTINE_TABLE = "quarantine"
ARRIVALS_TABLE = "arrivals"

SOURCE_FILE_KEY = Key(["source_file"], group=KEY_GROUP)
_DOCUMENT_UPSERT_KEY = Key([*DOCUMENT_KEY])
_VERSION_KEY = Key(["object_id", "source_file", "payload_md5"])


class StagingContractError(ValueError):
    """Incoming staging rows contain a null or a duplicate source file. Nothing was committed."""


def open_staging(
    spark: SparkSession, staging_dir: str, initial: Staging | None = None
) -> TableStore:
    """Open the staging store. Missing tables are seeded from ``initial`` or created empty."""
    store = TableStore(spark, staging_dir)
    get_initial_rows = initial or (
        lambda resource: literal_rows(spark, [], STAGING_SCHEMA)
    )
    missing = [
        resource for resource in RESOURCES if staging_table(resource) not in store
    ]
    if missing:
        upsert_staged(
            store, {resource: get_initial_rows(resource) for resource in missing}
        )
        store.commit()
    return store


def get_staging_tables(store: TableStore) -> Staging:
    """Return a reader for the staging tables in ``store``, as expected by the warehouse jobs."""
    return lambda resource: store.read(staging_table(resource))


def upsert_staged(store: TableStore, documents: Mapping[str, DataFrame]) -> None:
    """Upsert each resource's documents, raising if they violate the staging contract.

    Upserting valid rows keeps a table valid, so only the incoming rows need checking.
    """
    tables = {staging_table(resource): df for resource, df in documents.items()}
    run_concurrently(
        store.spark,
        *(
            partial(store.upsert, table, df, SOURCE_FILE_KEY)
            for table, df in tables.items()
        ),
        partial(_enforce_contract, tables),
    )


def stage_deliveries(store: TableStore, deliveries: DataFrame) -> DataFrame:
    """Route deduplicated deliveries to staging or quarantine. The caller must commit.

    Returns the rows recorded in the arrivals table.
    """
    accepted = deliveries.filter(IS_ACCEPTED)
    documents = {
        resource: to_staging_rows(accepted.filter(f"resource = '{resource}'"))
        for resource in RESOURCES
    }
    arrivals, *_ = run_concurrently(
        store.spark,
        lambda: record_arrivals(store, accepted),
        lambda: upsert_staged(store, documents),
        lambda: _quarantine(store, deliveries.filter(IS_REJECTED)),
    )
    return arrivals


def record_arrivals(store: TableStore, deliveries: DataFrame) -> DataFrame:
    """Record ``deliveries`` as applied. Expects one delivery per document."""
    arrivals = deliveries.selectExpr(*DOCUMENT_KEY, "object_id").filter(
        "object_id IS NOT NULL"
    )
    return store.upsert(ARRIVALS_TABLE, arrivals, _DOCUMENT_UPSERT_KEY)


@contextmanager
def new_deliveries(store: TableStore, deliveries: DataFrame) -> Iterator[DataFrame]:
    """Yield the deduplicated ``deliveries``, skipping documents already loaded into ``store``.

    A document is already loaded if the same or a later delivery was applied. A delivery without an
    id, such as a file read from a directory tree, is always included.
    """
    with spooled(deduplicate_deliveries(deliveries)) as deduplicated:
        if ARRIVALS_TABLE not in store:
            yield deduplicated
            return
        applied = store.lookup(ARRIVALS_TABLE, deduplicated.selectExpr(*DOCUMENT_KEY))
        joined = deduplicated.join(
            applied.toDF(*DOCUMENT_KEY, "applied"), list(DOCUMENT_KEY), "left"
        )
        pending = joined.filter(f"{IS_REJECTED} OR (object_id > applied) IS NOT FALSE")
        with spooled(pending.selectExpr(*deduplicated.columns)) as batch:
            yield batch


def load_deliveries(store: TableStore, deliveries: DataFrame) -> DataFrame:
    """Load a batch and commit. Each document's latest delivery overwrites any staged version.

    Returns every staged row with its ``target_table``, ``payload_md5`` in place of the payload, and
    a ``load_action`` of 'inserted', 'updated' or 'kept'.
    """
    existing = staged_index(get_staging_tables(store)).selectExpr(
        *DOCUMENT_KEY, "true AS known"
    )
    with spooled(deduplicate_deliveries(deliveries)) as deduplicated:
        loaded = stage_deliveries(store, deduplicated).selectExpr(
            *DOCUMENT_KEY, "true AS loaded"
        )
    store.commit()
    action_expr = "if(loaded, if(known, 'updated', 'inserted'), 'kept') AS load_action"
    return (
        staged_digests(get_staging_tables(store))
        .join(existing, list(DOCUMENT_KEY), "left")
        .join(loaded, list(DOCUMENT_KEY), "left")
        .selectExpr(
            "target_table",
            "source_file",
            "ingestion_timestamp",
            "payload_md5",
            action_expr,
        )
    )


def load_tree(
    store: TableStore, root: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Load every file under ``root``, regardless of modification time or size, and commit.

    Returns every document in the directory tree or in staging, with its load status in ``found``
    and the currently staged ``payload_md5``.
    """
    status_expr = f"""CASE
        WHEN NOT {KNOWN_RESOURCE} THEN 'unknown_resource'
        WHEN {IS_REJECTED} THEN 'invalid_json'
        WHEN staged_digest IS NULL THEN 'inserted'
        ELSE if(staged_digest = digest, 'same', 'changed')
    END AS found"""
    with cached(
        with_reject_reasons(read_as_deliveries(store.spark, root, loaded_at))
    ) as files:

        def lookup_staged_digests(resource: str) -> DataFrame:
            keys = files.filter(f"resource = '{resource}'").select("source_file")
            return store.lookup(staging_table(resource), keys).selectExpr(
                f"'{resource}' AS resource",
                "source_file",
                "sha2(raw_data, 256) AS staged_digest",
            )

        digests = files.selectExpr(
            *DOCUMENT_KEY, "reasons", "sha2(raw_data, 256) AS digest"
        )
        staged = union_all(map(lookup_staged_digests, RESOURCES))
        joined = digests.join(staged, list(DOCUMENT_KEY), "left")
        statuses = materialize(joined.selectExpr(*DOCUMENT_KEY, status_expr))
        stage_deliveries(store, files)
    store.commit()
    return statuses.join(
        staged_digests(get_staging_tables(store)), list(DOCUMENT_KEY), "full"
    ).selectExpr(*DOCUMENT_KEY, "coalesce(found, 'no_file') AS found", "payload_md5")


def quarantine_rejects(deliveries: DataFrame, quarantine_dir: str) -> DataFrame:
    """Quarantine the rejected deliveries without loading the valid ones."""
    store = TableStore(deliveries.sparkSession, quarantine_dir)
    with cached(filter_rejected(deliveries)) as rejected:
        _quarantine(store, rejected)
    store.commit()
    return store.read(QUARANTINE_TABLE)


def _quarantine(store: TableStore, rejected: DataFrame) -> None:
    versions = rejected.selectExpr("*", "md5(raw_data) AS payload_md5")
    store.insert_missing(QUARANTINE_TABLE, versions, _VERSION_KEY)


def _enforce_contract(tables: Mapping[str, DataFrame]) -> None:
    checks = [check for table in tables for check in staging_checks(table)]
    failed_checks = (
        find_failing_groups(tables.__getitem__, checks)
        .selectExpr(*CHECK_ID)
        .distinct()
        .collect()
    )
    if failed_checks:
        details = sorted(
            f"{row.check_name}({row.table_name}.{row.target})" for row in failed_checks
        )
        raise StagingContractError(f"Failed checks: {', '.join(details)}")
