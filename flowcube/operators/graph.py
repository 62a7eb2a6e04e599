"""Alias chains: spellings whose standard name is itself aliased onward.

The links form a directed graph that is walked breadth-first with joins, one hop
per round, so each (spelling, final name) pair is first reached at its fewest hops. What a
round finds is checkpointed to the shared checkpoint folder, so the plan does
not grow with the chain length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def alias_links(aliases: DataFrame) -> DataFrame:
    """Distinct links src -> dst: alias rows with a standard name other than the spelling."""
    return (
        aliases.select(F.col("cname_merge").alias("src"), F.col("country_display_short").alias("dst"))
        .filter(F.col("dst").isNotNull() & F.col("src").isNotNull() & (F.col("src") != F.col("dst")))
        .distinct()
    )


def _leading_to(links: DataFrame, ends: DataFrame) -> DataFrame:
    """`ends` (node, end, hops) and every node that leads to one of their nodes, with its `end` and the fewest hops.

    Each round keeps only what it finds anew.
    """
    found = [ends.checkpoint()]
    while True:
        latest = found[-1].withColumnRenamed("node", "dst")
        known = reduce(DataFrame.union, found).select("node", "end")
        further = links.join(latest, "dst").select(F.col("src").alias("node"), "end", (F.col("hops") + 1).alias("hops"))
        fresh = further.distinct().join(known, ["node", "end"], "left_anti").checkpoint()
        if fresh.isEmpty():
            return reduce(DataFrame.union, found)
        found.append(fresh)


def resolve_chains(aliases: DataFrame) -> DataFrame:
    """Final names of every linked spelling: spelling, final_name, hops, cyclic.

    One row per terminal (a name without an outgoing link) reachable from the spelling,
    with the fewest links to it. A spelling that can reach a name from which no terminal
    is reachable (a cycle) also gets one row with NULL final name and hops, cyclic true.

    Links are followed backwards from where they end, so a cycle of n names costs n rows, and
    not one for each two of them.
    """
    links = alias_links(aliases).checkpoint()
    sources = links.select(F.col("src").alias("node")).distinct()
    terminals = links.select(F.col("dst").alias("node")).distinct().join(sources, "node", "left_anti")
    finals = _leading_to(links, terminals.select("node", F.col("node").alias("end"), F.lit(0).alias("hops"))).filter("hops > 0")
    endless = sources.join(finals.select("node"), "node", "left_anti")
    cyclic = _leading_to(links, endless.select("node", F.lit("").alias("end"), F.lit(0).alias("hops")))
    return finals.select(F.col("node").alias("spelling"), F.col("end").alias("final_name"), "hops", F.lit(False).alias("cyclic")).union(
        cyclic.select("node", F.lit(None).cast("string"), F.lit(None).cast("int"), F.lit(True))
    )
