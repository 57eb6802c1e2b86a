"""Keep the per-column NUL audit of staging current as files arrive.

The 17 counts are a global streaming aggregation: each micro-batch is
partially aggregated in its tasks and merged into one state row kept under
the checkpoint, so a restart resumes from the stored counts and the file
source's log makes sure no file is counted twice or skipped. Every trigger
overwrites the output folder with the complete current row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stageflow.operators.quality import audit
from stageflow.schemas import TEXT_COLUMNS
from stageflow.streaming.promote import staging_stream


def audit_stream(
    spark: SparkSession,
    staging_dir: str,
    output_path: str,
    checkpoint: str,
    *,
    path_glob: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the incremental audit; the current counts are at `output_path`."""
    counts = audit(staging_stream(spark, staging_dir, path_glob, max_files_per_trigger), TEXT_COLUMNS)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(output_path)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
