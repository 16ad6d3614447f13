"""Part families: parts linked through the referenced-part fields of transactions
(substitutes, rework), grouped into connected components.

Components are found by repeated min-label propagation with pointer jumping: every
round each part takes the smallest label among itself and its neighbours, then the
label of its label.  Labels only decrease and stay inside a component, so when a round
changes nothing every part carries the smallest part of its component.  Each round is a
join and a grouped minimum (partial aggregation keeps hub parts cheap), and the labels
are checkpointed into the shared checkpoint folder to cut the lineage.  All parts of a family
share a label, so look-ups by label spread a large family over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.config import FactConfig
from ledgerloom.functions.text import clean_key, key_text
from ledgerloom.jobs.common import messages
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.transactions import eligible_messages
from ledgerloom.sources.schemas import PART_KEY, REF_PART_KEY

KW = {"broadcast_rows": FactConfig().broadcast_row_limit, "hot_rows": FactConfig().hot_key_rows}


def part_links(msgs: DataFrame, cfg: FactConfig) -> DataFrame:
    """Undirected links (src, dst) between a transaction's part and its referenced part."""
    rows = eligible_messages(msgs, cfg).where(
        clean_key("part_base_num").isNotNull() & clean_key("ref_part_base_num").isNotNull())
    pairs = rows.select(key_text(*[clean_key(c) for c in PART_KEY]).alias("a"),
                        key_text(*[clean_key(c) for c in REF_PART_KEY]).alias("b")).distinct()
    return pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))).distinct()


def connected_components(edges: DataFrame, broadcast_rows: int = KW["broadcast_rows"], hot_rows: int = KW["hot_rows"]) -> DataFrame:
    """(vertex, label) with label the smallest vertex of the vertex's component.

    The two limits are those of ``lookup_join``, for look-ups by label.
    """
    labels = edges.select(F.col("src").alias("v")).distinct().withColumn("label", F.col("v")).checkpoint()
    while True:
        offered = edges.join(labels.withColumnRenamed("v", "src"), "src").select(
            F.col("dst").alias("v"), F.col("label").alias("offer"))
        best = labels.join(offered.groupBy("v").agg(F.min("offer").alias("offer")), "v", "left").select(
            "v", F.least("label", F.coalesce("offer", "label")).alias("label")).checkpoint()
        parent = best.select(F.col("v").alias("_parent"), F.col("label").alias("grand"))
        jumped = lookup_join(best, parent, ["label"], ["_parent"], broadcast_rows=broadcast_rows, hot_rows=hot_rows).select(
            "v", F.least("label", F.coalesce("grand", "label")).alias("label"))
        jumped = jumped.checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "v").where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def part_reference_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each linked part with its family (smallest part of its component) and family size."""
    labels = connected_components(part_links(messages(spark, source_dir), FactConfig()))
    sizes = labels.groupBy(F.col("label").alias("_family")).agg(F.count(F.lit(1)).alias("family_size"))
    return lookup_join(labels, sizes, ["label"], ["_family"], **KW).select(F.col("v").alias("part"), F.col("label").alias("family"), "family_size")
