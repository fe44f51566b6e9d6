"""Helpers for building small DataFrames and comparing results."""

import json
import math
from collections import Counter
from pathlib import Path
from uuid import uuid4

import duckdb

from pitchlake.operators.entities import from_documents
from pitchlake.queries.sql import sql_for
from pitchlake.relational import literal_rows
from pitchlake.sources.inputs import DELIVERY_SCHEMA, RESPONSE_SCHEMA, STAGING_SCHEMA
from tests.datasets import RESOURCES, SCHEMAS, staged, write_inputs


def create_staging_df(spark, rows):
    return literal_rows(spark, [row.values() for row in rows], STAGING_SCHEMA)


def create_delivery_df(spark, rows):
    return literal_rows(spark, [row.values() for row in rows], DELIVERY_SCHEMA)


def create_response_df(spark, rows):
    return literal_rows(spark, [row.values() for row in rows], RESPONSE_SCHEMA)


def build_staging_from_documents(spark, **documents):
    """Return a staging table lookup with one document per given resource; others are empty."""
    tables = {name: [staged(name, document)] for name, document in documents.items()}
    return lambda resource: create_staging_df(spark, tables.get(resource, []))


def build_entities(spark, **documents):
    return from_documents(build_staging_from_documents(spark, **documents))


def evaluate(spark, expression, texts) -> list:
    """Evaluate a SQL expression for each value in ``texts``, exposed as the ``text`` column."""
    df = literal_rows(spark, [(text,) for text in texts], "text string")
    return [value for (value,) in collect_rows(df, expression)]


def is_strict_json(text) -> bool:
    try:
        json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return False
    return True


def run_sql(statement, input_dir):
    """Run a DuckDB statement against the tables in ``input_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(input_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(statement).to_arrow_table()


def expected_rows(query_name, input_dir) -> list[tuple]:
    """Run a query's reference SQL in DuckDB and return the rows as tuples."""
    return tuples(run_sql(sql_for(query_name), input_dir))


def expected_records(query_name, input_dir) -> list[dict]:
    return run_sql(sql_for(query_name), input_dir).to_pylist()


def write_upserted_tables(input_dir, output_dir) -> str:
    """Write the staging tables from ``input_dir`` to ``output_dir`` with deliveries upserted."""
    rows_by_table = {f"{name}_raw": [] for name in RESOURCES}
    for row in expected_records("loaded_documents", input_dir):
        rows_by_table[row["target_table"]].append(row)
    return write_inputs(output_dir, **rows_by_table)


def tuples(table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df, *columns) -> list[tuple]:
    """Collect the rows of a DataFrame as tuples, with timestamps in UTC."""
    return tuples((df.selectExpr(*columns) if columns else df).toArrow())


def assert_same_rows(actual, expected) -> None:
    """Assert that two multisets of rows are equal, comparing floats to nine significant digits."""
    actual_counts = Counter(tuple(map(_normalize_value, row)) for row in actual)
    expected_counts = Counter(tuple(map(_normalize_value, row)) for row in expected)
    unexpected = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"


def get_executed_plan(df) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_plans(spark, action) -> str:
    """Return the physical plans of all queries run by ``action``, including scratch writes."""

    def get_executions() -> dict:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return {
            run.executionId(): run
            for run in map(executions.apply, range(executions.size()))
        }

    last_id = max(get_executions(), default=-1)
    action()
    return "".join(
        run.physicalPlanDescription()
        for run_id, run in get_executions().items()
        if run_id > last_id
    )


def capture_stage_metrics(spark, action) -> list:
    """Return the metrics of every Spark stage run by ``action``."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    tracked_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_ids
    ]


def measure_shuffle_bytes(spark, action) -> int:
    return sum(
        stage.shuffleWriteBytes() for stage in capture_stage_metrics(spark, action)
    )


def _normalize_value(value):
    if isinstance(value, float) and math.isfinite(value):
        return float(f"{value:.9g}")
    return tuple(value) if isinstance(value, list) else value
