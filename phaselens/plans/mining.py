"""Pattern co-occurrence mining: frequent pattern sets and association rules among active
phases, each phase taken as the set of its distinct pattern ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phaselens.functions import predicates as P
from phaselens.operators.itemsets import association_rules, frequent_itemsets


def frequent_pattern_sets(phases: DataFrame, min_support: float = 0.01) -> DataFrame:
    f = frequent_itemsets(phases.where(P.is_active()), "patterns", min_support)
    return f.select(F.array_join("itemset", ",").alias("pattern_set"), F.col("size").cast("int").alias("size"),
                    F.col("support").cast("long").alias("phases"))


def pattern_association_rules(phases: DataFrame, min_support: float = 0.01,
                              min_confidence: float = 0.5) -> DataFrame:
    active = phases.where(P.is_active())
    f = frequent_itemsets(active, "patterns", min_support)
    rules = association_rules(f, active.agg(F.count("*")), min_confidence)
    return rules.select(F.array_join("antecedent", ",").alias("antecedent"),
                        F.col("consequent").cast("int").alias("consequent"),
                        F.col("support").cast("long").alias("phases"), "confidence", "lift")
