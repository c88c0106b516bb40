"""Streaming monitor of the fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayroll.spec import FETCH_LOG_SCHEMA
from dayroll.streaming.feeds import read_landing


def request_monitor(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per target day: requests, OK / EMPTY / ERROR answers and the latest response, kept current.

    A stateful streaming aggregation holds one row per day; each trigger
    rewrites the small result table with the complete current answer, so a
    restart from the checkpoint converges on the same table.
    """
    stream = read_landing(spark, folder, FETCH_LOG_SCHEMA, file_glob, max_files_per_trigger)
    code = F.col("result_code")
    per_day = stream.groupBy("load_dt").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(code == "OK", 1)).alias("n_ok"),
        F.count(F.when(code == "EMPTY", 1)).alias("n_empty"),
        F.count(F.when(code == "ERROR", 1)).alias("n_error"),
        F.max("responded_at").alias("last_response"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    query = (
        per_day.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(table)
