"""Accounts with similar names, by the share of three-character pieces that two names have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctpulse.sources.sinks import stored

LEAST_SIMILARITY_PCT = 70
NO_NAMES = ("n/a", "null", "unknown")


def name_pieces(accounts: DataFrame) -> DataFrame:
    """(account_id, account_name, pieces): the sorted distinct pieces of each usable name."""
    plain = F.trim(F.regexp_replace(F.lower("account_name"), r"[^\p{L}\p{M}\p{N}]+", " "))
    usable = F.col("account_name").rlike(r"[\p{L}\p{N}]") & ~F.lower("account_name").isin(*NO_NAMES)
    padded = accounts.where(usable).select("account_id", "account_name", F.concat(F.lit(" "), plain, F.lit(" ")).alias("_name"))
    pieces = F.expr("transform(sequence(1, length(_name) - 2), i -> substring(_name, i, 3))")
    return padded.select("account_id", "account_name", F.array_sort(F.array_distinct(pieces)).alias("pieces"))


def _nearest(sets: DataFrame) -> DataFrame:
    """For each set of pieces that only one account has, the most similar other set, if similar enough.

    Two sets that share 70% of their pieces also share one among the rarest pieces of each: those that
    remain when 70% are taken away.  Only sets with such a piece in common are compared, in full, where they
    meet at the first one.  So pairs are neither stored nor made unique, however many there are.
    """
    common = sets.select(F.explode("pieces").alias("piece")).groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    account = (F.col("first.account_id").alias("account_id"), F.col("first.account_name").alias("account_name"))
    ranked = sets.select(*account, F.col("second").isNull().alias("asks"), F.explode("pieces").alias("piece")).join(common, "piece").groupBy(
        "account_id", "account_name", "asks"
    ).agg(F.transform(F.array_sort(F.collect_list(F.struct("n", "piece"))), lambda x: x.piece).alias("pieces"))
    size = F.size("pieces")
    short = size - F.ceil(size * LEAST_SIMILARITY_PCT / 100) + 1
    rare = ranked.select("*", F.posexplode(F.slice("pieces", F.lit(1), short.cast("int"))).alias("before", "piece"))
    theirs = rare.drop("asks").withColumnsRenamed({c: f"match_{c}" for c in ("account_id", "account_name", "pieces", "before")})
    their_size = F.size("match_pieces")
    enough = lambda both: 100 * both >= LEAST_SIMILARITY_PCT * (size + their_size - both)
    # Sets that meet first here have only what follows in common.
    first = ~F.arrays_overlap(F.slice("pieces", F.lit(1), F.col("before")), F.slice("match_pieces", F.lit(1), F.col("match_before")))
    most = F.least(size - F.col("before"), their_size - F.col("match_before"))
    met = rare.where("asks").join(theirs, "piece").where((F.col("account_id") != F.col("match_account_id")) & enough(most) & first)
    similar = met.withColumn("both", F.size(F.array_intersect("pieces", "match_pieces"))).where(enough(F.col("both"))).withColumn(
        "similarity", F.col("both") / (size + their_size - F.col("both")))
    match = F.struct("match_account_id", "match_account_name", "similarity")
    best = F.struct((-F.col("similarity")).alias("s"), F.col("match_account_id").alias("id"))
    return similar.groupBy("account_id", "account_name").agg(F.min_by(match, best).alias("m")).select("account_id", "account_name", "m.*")


def similar_account_names(accounts: DataFrame) -> DataFrame:
    """The other account with the most similar name, for every account that has one.

    Accounts with the same pieces match the first of their group, and it matches the second.  Only the
    others are compared with every group, so a name shared by many accounts is looked at once.
    """
    named = stored(name_pieces(accounts), "name-pieces")
    order = Window.partitionBy("pieces").orderBy("account_id")
    firsts = named.withColumn("_rank", F.row_number().over(order)).where("_rank <= 2")
    account = F.struct("account_id", "account_name")
    sets = firsts.groupBy("pieces").agg(
        F.min_by(account, "_rank").alias("first"), F.max_by(F.when(F.col("_rank") == 2, account), "_rank").alias("second")
    )
    sets = stored(sets, "name-sets")
    match = F.when(F.col("account_id") == F.col("first.account_id"), F.col("second")).otherwise(F.col("first"))
    equal = named.join(sets.where("second is not null").select("pieces", "first", "second"), "pieces").withColumn("m", match).select(
        "account_id", "account_name", F.col("m.account_id").alias("match_account_id"),
        F.col("m.account_name").alias("match_account_name"), F.lit(1.0).alias("similarity"),
    )
    return equal.unionByName(_nearest(sets))
