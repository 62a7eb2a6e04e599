"""How raw spellings resolve to standard names, and suggestions for missing aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcube.functions import money_sum, scale_amount


def raw_names(transactions: DataFrame) -> DataFrame:
    """Raw names per role with their transaction rows and scaled commitments.

    Columns: role (recipient or donor), raw_name, rows, commit. One shuffle for both
    roles, pre-aggregated per task, so a hot donor is combined map-side.
    """
    amount = scale_amount("usd_commitment_defl")
    roles = F.array(
        F.struct(F.lit("recipient").alias("role"), F.col("recipient_name").alias("raw_name")),
        F.struct(F.lit("donor").alias("role"), F.col("donor_name").alias("raw_name")),
    )
    return (
        transactions.select(F.explode(roles).alias("n"), amount.alias("amount"))
        .groupBy(F.col("n.role").alias("role"), F.col("n.raw_name").alias("raw_name"))
        .agg(F.count(F.lit(1)).alias("rows"), money_sum("amount").alias("commit"))
    )


def resolve_names(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each (role, raw_name) with every standard name it resolves to: standard_name added.

    Every alias row whose spelling equals the raw name exactly gives its standard name; a
    NULL standard name or no matching row gives the raw name itself. Each standard name comes once.
    """
    a = aliases.select(F.col("cname_merge").alias("__s"), F.coalesce("country_display_short", "cname_merge").alias("__std")).distinct()
    joined = names.join(a, names["raw_name"].eqNullSafe(a["__s"]), "left")
    return joined.withColumn("standard_name", F.coalesce(F.col("__std"), F.col("raw_name"))).drop("__s", "__std")


def unmatched(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Non-NULL raw names that no alias row spells exactly."""
    a = aliases.select(F.col("cname_merge").alias("__s")).distinct()
    return names.filter(F.col("raw_name").isNotNull()).join(a, names["raw_name"] == a["__s"], "left_anti")


# Accented letters and the plain letters they are compared as when suggesting aliases.
_ACCENTED = "àáâãäåāçćčèéêëēìíîïīñńòóôõöøōùúûüūýÿžšł"
_PLAIN = "aaaaaaaccceeeeeiiiiinnooooooouuuuuyyzsl"

# Words that do not tell country names apart.
_FILLER_WORDS = ("of", "the", "republic", "rep", "kingdom", "federal", "and", "de", "la", "el")

# Share of equal letters from which a standard name is proposed: one slip in five letters.
LEAST_SIMILARITY = 0.8


def match_key(name: Column) -> Column:
    """Spelling-insensitive comparison key: case, accents, apostrophes, filler words and spacing ignored."""
    s = F.translate(F.lower(name), _ACCENTED, _PLAIN)
    s = F.regexp_replace(s, "[’‘`´']", "")
    s = F.regexp_replace(s, "[^a-z0-9]+", " ")
    words = F.filter(F.split(F.trim(s), " "), lambda w: (w != "") & ~w.isin(list(_FILLER_WORDS)))
    return F.array_join(F.array_sort(words), " ")


def _letter_triples(key: Column) -> Column:
    padded = F.concat(F.lit(" "), key, F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(key)), lambda i: F.substring(padded, i, F.lit(3))))


def suggest_aliases(names: DataFrame, aliases: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Alias rows to add for raw spellings without one.

    Spellings compare with standard names through a key that ignores case, accents,
    apostrophes, filler words (Republic of, Rep., ...) and word order. Equal keys score 1.
    Other spellings are compared by letters with the standard names that share three letters
    in a row, and the best ones that are at least `least` alike are proposed. A spelling that is
    a standard name itself needs no alias.
    Columns: role, cname_merge, country_display_short, method, score, rows.
    """
    standard = aliases.select(F.col("country_display_short").alias("std")).filter("std is not null").distinct()
    todo = unmatched(names, aliases).select("role", "raw_name", "rows", match_key(F.col("raw_name")).alias("key"))
    todo = todo.join(standard, F.col("raw_name") == F.col("std"), "left_anti").filter("key <> ''")
    keyed = standard.withColumn("skey", match_key(F.col("std"))).filter("skey <> ''")
    triples = keyed.withColumn("letters", F.explode(_letter_triples(F.col("skey"))))
    alike = 1 - F.levenshtein("key", "skey") / F.greatest(F.length("key"), F.length("skey"))
    best = Window.partitionBy("role", "raw_name").orderBy(F.col("score").desc())
    return (
        todo.withColumn("letters", F.explode(_letter_triples(F.col("key"))))
        .join(triples, "letters")
        .select("role", "raw_name", "rows", "std", alike.alias("score"))
        .distinct()
        .filter(F.col("score") >= least)
        .withColumn("place", F.rank().over(best))
        .filter("place = 1")
        .select(
            "role",
            F.col("raw_name").alias("cname_merge"),
            F.col("std").alias("country_display_short"),
            F.when(F.col("score") == 1, "same key").otherwise("similar letters").alias("method"),
            "score",
            "rows",
        )
    )
