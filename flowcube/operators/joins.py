"""Joins against lookup tables.

No side is told to be broadcast. Spark broadcasts a lookup table if its size is known to be below
`spark.sql.autoBroadcastJoinThreshold`, and shuffles both sides otherwise, with adaptive execution
splitting skewed partitions. So a lookup that grows with the data never turns into an oversized
broadcast, and no job has to count its rows first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    facts: DataFrame,
    dim: DataFrame,
    pairs: Sequence[tuple[str, str]],
    take: Sequence[tuple[str, str]],
    how: str = "left",
) -> DataFrame:
    """Left-join `dim` onto `facts` on null-safe key pairs and add `dim` columns.

    `take` lists (dim column, output name). Repeated dimension keys repeat the fact row
    once per match; a fact row without a match keeps NULLs.
    """
    d = dim.select(
        *[F.col(r).alias(f"__k{i}") for i, (_, r) in enumerate(pairs)],
        *[F.col(c).alias(out) for c, out in take],
    )
    cond = None
    for i, (lcol, _) in enumerate(pairs):
        c = facts[lcol].eqNullSafe(d[f"__k{i}"])
        cond = c if cond is None else cond & c
    joined = facts.join(d, cond, how)
    return joined.drop(*[f"__k{i}" for i in range(len(pairs))])


def spread_join(requests: DataFrame, answers: DataFrame, key: str, most: int = 1_000_000) -> DataFrame:
    """Join `answers`, a few rows for each `key`, to `requests`, of which very many may share one key.

    The requests of a key are dealt out in parts of about `most`, and its answers are repeated for each part,
    so that no task holds all requests of a popular key. Only keys with more than `most` requests are
    listed for this, so the list has one row for each `most` requests at the very most.
    """
    popular = requests.groupBy(key).count().filter(F.col("count") > most)
    popular = popular.select(F.col(key).alias("__popular"), F.ceil(F.col("count") / most).cast("int").alias("__parts"))

    def dealt(rows: DataFrame) -> DataFrame:
        found = rows.join(F.broadcast(popular), F.col(key) == F.col("__popular"), "left").drop("__popular")
        return found.withColumn("__parts", F.coalesce("__parts", F.lit(1)))

    part = F.pmod(F.xxhash64(*requests.columns), F.col("__parts")).cast("int")
    left = dealt(requests).withColumn("__part", part).drop("__parts")
    right = dealt(answers).withColumn("__part", F.explode(F.sequence(F.lit(0), F.col("__parts") - 1))).drop("__parts")
    return left.join(right, [key, "__part"]).drop("__part")
