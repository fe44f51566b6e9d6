"""List the documents expected by the configuration and those present in staging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from pitchlake.functions.keys import object_key
from pitchlake.relational import union_all
from pitchlake.sources.inputs import RESOURCES, Staging, staging_table

TOPIC_PREFIX = "competitions"


def expected_documents(league_seasons: DataFrame) -> DataFrame:
    """Return one row per league, season and ``resource``, with ``topic`` and ``source_file``."""
    return league_seasons.selectExpr(
        "*", f"explode(array{RESOURCES}) AS resource"
    ).selectExpr(
        "*",
        f"concat_ws('/', '{TOPIC_PREFIX}', league, resource) AS topic",
        f"{object_key()} AS source_file",
    )


def expand_by_season(leagues: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Return one row per league and ``season``."""
    return leagues.withColumn("season", explode(lit(list(seasons)).cast("array<int>")))


def union_staging_tables(staging: Staging) -> DataFrame:
    """Union the four staging tables, adding ``resource`` and ``target_table`` columns."""
    return union_all(
        staging(resource).selectExpr(
            f"'{resource}' AS resource",
            f"'{staging_table(resource)}' AS target_table",
            "*",
        )
        for resource in RESOURCES
    )


def staged_index(staging: Staging) -> DataFrame:
    """Return ``resource``, ``source_file`` and ``ingestion_timestamp`` for each staged document."""
    return union_staging_tables(staging).drop("target_table", "raw_data")


def staged_digests(staging: Staging) -> DataFrame:
    """Return :func:`union_staging_tables` with ``payload_md5`` in place of the payload."""
    return union_staging_tables(staging).selectExpr(
        "* EXCEPT (raw_data)", "md5(raw_data) AS payload_md5"
    )
