"""The current transaction table: one row for each record, its newest version across all deliveries.

Records lie in buckets by a hash of their id. A merge compares a delivery with the ids and times of the records that
are saved, and adds only versions that are newer, so merging a delivery again writes nothing. Newer versions
first lie beside the older ones; a bucket with several such layers is written anew in the same merge. So small
deliveries don't rewrite the table, and it doesn't grow beyond a few layers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube import schemas
from flowcube.operators.feed import latest_versions
from flowcube.sources import cube_store as store

BUCKETS = 64
MOST_VERSIONS = 4
_BUCKET_COUNT = "bucket_count"


def _saved(spark: SparkSession, folder: str, versions: dict[int | None, str]) -> DataFrame:
    return store.read_years(spark, folder, store.RECORDS, versions, schemas.TRANSACTIONS)


def merge_deliveries(deliveries: DataFrame, folder: str, buckets: int = BUCKETS, most_versions: int = MOST_VERSIONS) -> int:
    """Merge deliveries, in any order, into the table in `folder`; returns how many buckets changed.

    The number of buckets is that of the first merge. If another merge ends first, this one ends with a StateChangedError.
    """
    spark = deliveries.sparkSession
    before = store.current(spark, folder)
    buckets = int(before.get(_BUCKET_COUNT, {None: buckets})[None])
    saved = before.get(store.RECORDS, {})
    bucket = F.pmod(F.xxhash64("record_id"), F.lit(buckets)).cast("int")
    new = latest_versions(deliveries)
    if saved:
        known = _saved(spark, folder, saved).select(F.col("record_id").alias("known_id"), F.col("reported_at").alias("known_at"))
        new = new.join(known, (F.col("record_id") == F.col("known_id")) & (F.col("known_at") >= F.col("reported_at")), "left_anti")
    added = store.save_years(new.withColumn("bucket", bucket), folder, store.RECORDS)
    if not added:
        return 0
    layers = {b: f"{saved[b]}+{v}" if b in saved else v for b, v in added.items()}
    crowded = {b: v for b, v in layers.items() if v.count("+") >= most_versions - 1}
    if crowded:
        compact = latest_versions(_saved(spark, folder, crowded)).withColumn("bucket", bucket)
        layers |= store.save_years(compact, folder, store.RECORDS)

    def merged(state: store.Manifest) -> store.Manifest:
        store.require_same(before, state, [store.RECORDS])
        return state | {store.RECORDS: saved | layers, _BUCKET_COUNT: {None: str(buckets)}}

    store.switch(spark, folder, merged)
    return len(added)


def current_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record_id: its newest version across all merged deliveries."""
    return latest_versions(_saved(spark, folder, store.current(spark, folder).get(store.RECORDS, {})))
