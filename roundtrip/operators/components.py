"""Connected groups of symbols linked through shared parent orders.

Leg-aware matching couples the symbols of one parent order. The groups are
the connected components of a bipartite graph per account (symbols and
parent ids as nodes, one edge per parented fill), labelled by their smallest
symbol. Labels spread by iterated joins (min-label propagation through the
parents, then a shortcut to the label's own label) until nothing changes;
every round is cut from the previous one's lineage, so the plan stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundtrip.session import cut_lineage

ACCT = "account_number"


def leg_components(fills: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Per account and symbol: the smallest symbol of its component and the
    number of symbols in it. Symbols without parents are their own group."""
    symbols = fills.select(ACCT, "symbol").distinct()
    edges = cut_lineage(
        fills.where(F.col("parent_order_id").isNotNull())
        .select(ACCT, "symbol", F.col("parent_order_id").alias("parent")).distinct(),
        checkpoint)
    labels = cut_lineage(
        edges.select(ACCT, "symbol").distinct().withColumn("label", F.col("symbol")),
        checkpoint)
    while True:
        by_parent = (edges.join(labels, [ACCT, "symbol"])
                     .groupBy(ACCT, "parent").agg(F.min("label").alias("plabel")))
        spread = (edges.join(by_parent, [ACCT, "parent"])
                  .groupBy(ACCT, "symbol").agg(F.min("plabel").alias("new")))
        hooked = (labels.join(spread, [ACCT, "symbol"], "left")
                  .select(ACCT, "symbol", "label",
                          F.least("label", "new").alias("hooked")))
        # Shortcut: a label is itself a symbol, so take its label too. Long
        # chains of legs then collapse in a few rounds instead of one per hop.
        jump = labels.select(ACCT, F.col("symbol").alias("hooked"),
                             F.col("label").alias("jumped"))
        updated = cut_lineage(
            hooked.join(jump, [ACCT, "hooked"], "left")
            .select(ACCT, "symbol",
                    F.least("hooked", "jumped").alias("new_label"),
                    "label")
            .select(ACCT, "symbol", F.col("new_label").alias("label"),
                    (F.col("new_label") < F.col("label")).alias("changed")),
            checkpoint)
        labels = updated.select(ACCT, "symbol", "label")
        if updated.where("changed").limit(1).count() == 0:
            break
    named = (symbols.join(labels, [ACCT, "symbol"], "left")
             .withColumn("component", F.coalesce("label", "symbol")))
    sizes = named.groupBy(ACCT, "component").agg(
        F.count(F.lit(1)).alias("component_symbols"))
    return named.join(sizes, [ACCT, "component"]).select(
        ACCT, "symbol", "component", F.col("component_symbols").cast("long"))
