"""Top-k co-occurring item pairs by shared owner count, computed without enumerating every pair per owner."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    posexplode,
    size,
    sort_array,
)

from carelake.operators.reporting import top_rows
from carelake.sources.workspace import create_small_dataframe, materialise

# Number of most frequent items in the initial candidate set.
TOP_CANDIDATE_ITEMS = 64


def top_pairs(
    df: DataFrame,
    owner_column: str,
    item_column: str,
    k: int,
    num_candidates: int = TOP_CANDIDATE_ITEMS,
) -> DataFrame:
    """Return the exact top ``k`` pairs (``first`` < ``second``) by ``owners`` count, breaking ties by ascending item.

    A pair has at most as many owners as its less frequent item, so only the most frequent items are paired. The
    candidate set is expanded until the next item is too infrequent to reach the top ``k``. A skewed owner with very
    many items, such as a placeholder id, therefore adds no more work than any other.
    """
    owner_items = materialise(
        df.select(col(owner_column).alias("owner"), col(item_column).alias("item"))
        .dropna()
        .distinct()
    )
    items_by_frequency = (
        owner_items.groupBy("item")
        .agg(count("*").alias("owners"))
        .orderBy(desc("owners"), "item")
    )
    while True:
        pair_counts = _count_pairs(
            owner_items.join(
                items_by_frequency.limit(num_candidates), "item", "left_semi"
            )
        )
        top_k = top_rows(pair_counts, k, "owners", "first", "second")
        first_excluded_item = items_by_frequency.offset(num_candidates).first()
        if first_excluded_item is None:
            return top_k
        top_k_rows = top_k.collect()
        if len(top_k_rows) == k and top_k_rows[-1].owners > first_excluded_item.owners:
            return create_small_dataframe(df.sparkSession, top_k_rows, top_k.schema)
        num_candidates *= 4


def _count_pairs(owner_items: DataFrame) -> DataFrame:
    # Aggregate owners with identical itemsets so that pairs are generated once per distinct itemset.
    itemsets = (
        owner_items.groupBy("owner")
        .agg(sort_array(collect_list("item")).alias("items"))
        .filter(size("items") > 1)
        .groupBy("items")
        .count()
    )
    later_items = F.slice("items", col("place") + 2, size("items"))
    return (
        itemsets.select("items", "count", posexplode("items").alias("place", "first"))
        .select("first", explode(later_items).alias("second"), "count")
        .groupBy("first", "second")
        .agg(F.sum("count").alias("owners"))
    )
