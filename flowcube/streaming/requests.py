"""Streaming answers to dashboard requests against the saved cube.

Every request is answered once, however late it or a retry of it arrives: Spark's keyed state holds the
ids of the requests so far, and a micro-batch only looks up its own. For very many requests,
set `spark.sql.streaming.stateStore.providerClass` to the RocksDB store, which keeps them on disk. A
micro-batch's answers are the slice `batch=N`, replaced on a replay, so a restart never answers a request twice.

The new requests of a micro-batch are written down first and answered from there. So the state is looked up once,
and the answers are planned as those of any other requests, with adaptive execution, which a stateful stream lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube.operators.selections import request_trends
from flowcube.sources import files
from flowcube.sources.cube_store import SavedCube

ANSWER_SCHEMA = "request_id bigint, year int, totalaid decimal(24,2), amtlbl string, batch bigint"


def start(requests: DataFrame, cube: DataFrame | SavedCube, folder: str, checkpoint: str, available_now: bool = True):
    """Start answering a stream of requests with yearly trends; returns the StreamingQuery.

    The ids in the checkpoint belong to the answers in `folder`, so a new checkpoint needs a new folder.
    """
    spark, answers = requests.sparkSession, f"{folder.rstrip('/')}/answers"
    if files.exists(spark, answers) and not files.exists(spark, checkpoint):
        raise ValueError(f"{answers} holds the answers of another checkpoint; start a new one in a new folder")

    def answer(batch: DataFrame, batch_id: int) -> None:
        asked = f"{folder.rstrip('/')}/asked/{batch_id}"
        batch.repartition(spark.sparkContext.defaultParallelism).write.mode("overwrite").parquet(asked)
        rows = request_trends(cube, spark.read.schema(batch.schema).parquet(asked)).withColumn("batch", F.lit(batch_id).cast("long"))
        rows.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("batch").parquet(answers)

    writer = requests.dropDuplicates(["request_id"]).writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_answers(spark: SparkSession, folder: str) -> DataFrame:
    """All answers written so far: request_id, year, totalaid, amtlbl."""
    path = f"{folder.rstrip('/')}/answers"
    return spark.read.schema(ANSWER_SCHEMA).parquet(path).select("request_id", "year", "totalaid", "amtlbl")
