"""Frequent itemsets and association rules over list columns, level by level (Apriori).

Rows are first collapsed into their distinct item sets with a count, so each level works on
that weighted table rather than on every row. Level k extends each frequent (k-1)-set held by
a row with one larger item of the same row, and sums the weights per candidate: a row only
ever carries the frequent sets it contains, and no candidate is tested against rows that
cannot contain it. Every level is one aggregation; the loop stops at the first empty level
and cuts the lineage between levels by writing each level to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phaselens.sources.workspace import materialize


def weighted_sets(df: DataFrame, items: str, keep_empty: bool = False) -> DataFrame:
    """``items`` (distinct non-null ids, ascending), ``_w`` (rows holding exactly that set)."""
    s = F.array_sort(F.array_distinct(F.filter(F.coalesce(F.col(items), F.array()), lambda x: x.isNotNull())))
    out = df.select(s.alias("items"))
    if not keep_empty:
        out = out.where(F.size("items") > 0)
    return out.groupBy("items").agg(F.count("*").alias("_w"))


def frequent_itemsets(df: DataFrame, items: str, min_support: float) -> DataFrame:
    """Every non-empty item set whose support (rows containing it) is at least
    ``min_support`` times the row count: ``itemset`` (ascending array), ``size``, ``support``."""
    sets = materialize(weighted_sets(df, items, keep_empty=True), "itemset-sets")
    # every row is in exactly one set (empty sets included), so the row count comes from the
    # small written table; no level reads the input again
    n_rows = sets.agg(F.coalesce(F.sum("_w"), F.lit(0)).alias("_n")).first()["_n"]
    threshold = F.lit(float(n_rows) * float(min_support))
    single = F.explode(F.transform("items", lambda i: F.array(i))).alias("itemset")
    rows = sets.select("items", "_w", single)
    levels = []
    k = 1
    while True:
        # written, as the rows of the next level and the result read it too
        frequent = materialize(rows.groupBy("itemset").agg(F.sum("_w").alias("support")).where(F.col("support") >= threshold), "itemsets")
        if frequent.isEmpty():
            break
        if k == 1:
            # No larger set holds an infrequent item. Of the others there are at most
            # (items per row) / min_support.
            items_left = frequent.agg(F.collect_list(F.get("itemset", F.lit(0)))).first()[0]
            left = sets.select(F.filter("items", lambda i: i.isin(items_left)).alias("items"), "_w").where(F.size("items") > 1)
            rows = left.groupBy("items").agg(F.sum("_w").alias("_w")).select("items", "_w", single)
        levels.append(frequent.select("itemset", F.lit(k).alias("size"), "support"))
        kept = rows.join(frequent.select("itemset"), "itemset", "left_semi")
        rows = kept.select("items", "_w", F.explode(F.transform(
            F.filter("items", lambda i: i > F.element_at(F.col("itemset"), -1)),
            lambda i: F.concat(F.col("itemset"), F.array(i)))).alias("itemset"))
        rows = materialize(rows, "itemset-rows")
        k += 1
    if not levels:
        return df.sparkSession.createDataFrame([], "itemset array<int>, size int, support bigint")
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def association_rules(frequent: DataFrame, n_rows: DataFrame, min_confidence: float) -> DataFrame:
    """Rules X => c for frequent sets Z = X + {c} with non-empty X: ``antecedent`` (array),
    ``consequent``, ``support`` (of Z), ``confidence`` = support(Z) / support(X) and
    ``lift`` = confidence / (support({c}) / rows). ``n_rows`` is a one-column, one-row frame
    holding the row count."""
    big = frequent.where(F.col("size") >= 2)
    rules = big.select(F.explode("itemset").alias("consequent"), "itemset", "support")
    rules = rules.select(F.array_remove("itemset", F.col("consequent")).alias("antecedent"), "consequent", "support")
    sup_x = frequent.select(F.col("itemset").alias("antecedent"), F.col("support").alias("_sx"))
    sup_c = frequent.where(F.col("size") == 1).select(F.get("itemset", 0).alias("consequent"),
                                                       F.col("support").alias("_sc"))
    total = n_rows.scalar()
    r = rules.join(sup_x, "antecedent").join(sup_c, "consequent")
    r = r.withColumn("confidence", F.col("support").cast("double") / F.col("_sx").cast("double"))
    r = r.where(F.col("confidence") >= F.lit(float(min_confidence)))
    return r.select("antecedent", "consequent", "support", "confidence",
                    (F.col("confidence") / (F.col("_sc").cast("double") / total.cast("double"))).alias("lift"))
