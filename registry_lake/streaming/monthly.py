"""Monthly encounter counts kept current while records arrive.

A streaming aggregation by (anio, mes) with no watermark: a late record
updates its month however old, and the state holds one row per month, so it
stays small.  Each micro-batch writes the complete current result over the
result table; the checkpoint records both the files already read and the
aggregation state, so a restart neither loses nor double-counts records, and
a replayed batch rewrites the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from registry_lake.operators.marts import monthly_count
from registry_lake.sinks.parquet import overwrite


def monthly_encounter_stream(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    result_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the stream over Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = monthly_count(reader.parquet(source_dir), "fechaid", "compact")

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite(batch, result_path)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
