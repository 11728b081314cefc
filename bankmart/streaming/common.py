"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_available(stream: DataFrame, checkpoint: str, batch_fn=None, sink: str | None = None,
                  output_mode: str = "append") -> None:
    """Process everything the source holds now, then stop.

    Progress is recorded in ``checkpoint``, so calling this again (after a crash
    or with new input) resumes after the last committed micro-batch.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    else:
        writer = writer.format("parquet").option("path", sink)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows written under ``path/batch=<id>`` folders, optionally only ids below ``before``.

    Each micro-batch owns one folder and overwrites it when replayed, so a batch
    that is retried after a failure never leaves duplicate rows behind.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        # No batch was written yet, or none that held rows.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    if before is not None:
        df = df.where(F.col("batch") < F.lit(before))
    return df


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one micro-batch's rows into its own folder, optionally partitioned further."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{path}/batch={batch_id}")
