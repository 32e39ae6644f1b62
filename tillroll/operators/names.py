"""Names that are nearly the same."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = 3


def similar_names(sales: DataFrame, min_similarity: float = 0.6) -> DataFrame:
    """Pairs of product names whose sets of three-letter pieces overlap by at least ``min_similarity``.

    Two sets can only be that similar if they share one of their rarest
    pieces, so names are brought together by these alone and compared in full
    afterwards.  Case does not count; names that are null or empty are left
    out.  ``shared_products`` counts the products sold under both names.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity has to be above 0 and at most 1")
    named = sales.select(F.lower("product_name").alias("name"), "product_id").where("name <> ''")
    names = named.groupBy("name").agg(F.collect_set("product_id").alias("products"))
    starts = F.sequence(F.lit(1), F.greatest(F.length("name") - (PIECE - 1), F.lit(1)))
    names = names.withColumn("pieces", F.array_distinct(F.transform(starts, lambda i: F.substr("name", i, F.lit(PIECE)))))
    each = names.select("name", F.size("pieces").alias("n"), F.explode("pieces").alias("piece"))
    counts = each.groupBy("piece").agg(F.count(F.lit(1)).alias("holders"))
    ranked = each.join(counts, "piece").groupBy("name", "n").agg(F.array_sort(F.collect_list(F.struct("holders", "piece"))).alias("ranked"))
    # Two sets that share s of their pieces have one in common among the first n - s + 1 of each.
    needed = F.ceil(F.col("n") * F.lit(min_similarity) - F.lit(1e-9)).cast("int")
    rare = ranked.select("name", "n", F.explode(F.slice("ranked", F.lit(1), F.col("n") - needed + 1)).alias("rare"))
    rare = rare.select("name", "n", F.col("rare.piece").alias("piece"))
    a, b = (rare.select(F.col("name").alias(f"name_{s}"), F.col("n").alias(f"n_{s}"), "piece") for s in "ab")
    fits = (F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * min_similarity - 1e-9) & (F.col("name_a") < F.col("name_b"))
    pairs = a.join(b, "piece").where(fits).select("name_a", "name_b").distinct()
    for s in "ab":
        pairs = pairs.join(names.select(*(F.col(c).alias(f"{c}_{s}") for c in ("name", "pieces", "products"))), f"name_{s}")
    shared = F.size(F.array_intersect("pieces_a", "pieces_b"))
    similarity = shared / (F.size("pieces_a") + F.size("pieces_b") - shared)
    return pairs.withColumn("similarity", similarity).where(F.col("similarity") >= min_similarity).select(
        "name_a", "name_b", "similarity", F.size(F.array_intersect("products_a", "products_b")).cast("long").alias("shared_products")
    )
