"""Run a streaming query that writes to a table store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from pitchlake.relational import literal_rows
from pitchlake.sources.store import TableStore


def drain(
    stream: DataFrame,
    output_dir: str,
    apply_batch: Callable[[TableStore, DataFrame], object],
    creates: str,
    output_mode: str = "append",
) -> TableStore:
    """Process all available input, committing once per micro-batch, and return the store.

    The checkpoint is stored alongside the tables, so the next call resumes where this one ended.
    Spark replays the last batch after a failure, so ``apply_batch`` must be idempotent. If the
    table named by ``creates`` is still missing at the end, no input was ever received, and an
    empty batch is applied to create it.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, output_dir)
        apply_batch(store, batch_df)
        store.commit()

    query = (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{output_dir}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    spark = stream.sparkSession
    if creates not in TableStore(spark, output_dir):
        commit_batch(literal_rows(spark, [], stream.schema.toDDL()), 0)
    return TableStore(spark, output_dir)
