"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

Prefix filtering: two similar sets must share one of their rarest tokens, their *prefixes*. All sets with a given
prefix token are sent to that token's bucket (``home``), identified by their minimum key hash. The tokens of a
near-duplicate cluster mostly map to the same bucket, so a set is shuffled a few times rather than once per token.
Large buckets are split into blocks, and each block pair is joined by ``SkippingJoin``. That step emits only link
counts and a spanning forest. When link counts are not needed, sets already known to be connected are not compared,
so the work stays linear even for very large clusters.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from carelake.llm.batches import arrow_schema, text_key, to_batch, with_joined_columns
from carelake.llm.set_skipping import SkippingJoin
from carelake.llm.shingles import build_ordered_shingle_sets
from carelake.operators.components import connected_components
from carelake.operators.joins import salted_join
from carelake.sources.workspace import materialise

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8

# Approximate upper bounds on the number of sets and shingles per block.
SETS_PER_BLOCK = 512
_SHINGLES_PER_BLOCK = 500_000

_LINKS_SCHEMA = "key binary, root binary, n_links long"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Cluster documents by linking all pairs whose shingle sets have a Jaccard similarity >= ``threshold``.

    Text is tokenised on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle is treated as
    a single shingle. Adds ``n_shingles``, ``n_links`` (the number of other rows linked to this one) and
    ``component_id`` (the minimum ``doc_id`` in the connected component). Shingles are compared by 64-bit hashes.

    Null or blank texts have no links. Identical texts and duplicate rows are linked to each other without being
    expanded into pairs. A row with a null id is linked as usual, but never supplies the ``component_id``.
    """
    join = _PartitionedSimilarityJoin(docs, shingle_words, threshold, block_sets)
    links = join.all_links()
    link_counts = links.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    n_links = when(
        col("size") > 0, coalesce("n_links", lit(0)) + col("copies") - 1
    ).otherwise(0)
    texts = _with_representatives(join.sets, _find_components(links)).join(
        link_counts, "key", "left"
    )
    clusters = texts.select("key", "size", n_links, "leader.first_id")
    # Spark can split a skewed key (a heavily duplicated text) across tasks only if both join sides are reshuffled.
    clusters = materialise(
        clusters.toDF("key", "n_shingles", "n_links", "component_id")
    )
    joined = with_joined_columns(docs, text_key(), clusters)
    return joined.withColumn(
        "component_id",
        when(col("n_shingles") > 0, col("component_id")).otherwise(_id()),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Keep exactly one row, with the lowest id, per ``cluster_near_duplicates`` cluster. Adds no columns."""
    join = _PartitionedSimilarityJoin(docs, shingle_words, threshold, block_sets)
    representatives = _with_representatives(join.sets, join.components()).filter(
        col("key") == col("leader.key")
    )
    keys_to_keep = representatives.select(
        struct("key", col("first_id").alias("id")).alias("identity"), lit(True)
    )
    join_key = struct(text_key().alias("key"), _id().alias("id"))
    has_words = coalesce(
        col("text").cast("string").rlike(r"[^\x20\x09-\x0D]"), lit(False)
    )
    keyed_docs = docs.select(join_key, has_words, struct("*")).toDF(
        "identity", "has_words", "row"
    )
    retained_docs = keyed_docs.join(
        keys_to_keep.toDF("identity", "leads"), "identity", "left"
    ).filter(col("leads") | ~col("has_words"))
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy(lit(0)))
    return (
        retained_docs.withColumn("repeat", row_number)
        .filter(col("repeat") == 1)
        .select("row.*")
    )


def _id() -> Column:
    return col("doc_id").cast("long")


class _PartitionedSimilarityJoin:
    """Similarity self-join on the shingle ``sets`` of a corpus's distinct texts, partitioned by bucket and block pair."""

    def __init__(
        self, docs: DataFrame, shingle_words: int, threshold: float, block_sets: int
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._block_sets = block_sets
        self.sets = materialise(
            build_ordered_shingle_sets(docs, shingle_words, self._threshold)
        )
        self._linkable = self.sets.filter(size("shingles") > 0).drop("first_id")
        self._visits = materialise(_visits(self._linkable, self._threshold)).withColumn(
            "settled", lit(False)
        )

    def all_links(self) -> DataFrame:
        """Return the link counts and spanning forests of all block pairs."""
        return self._links(self._in_blocks(self._visits), lit(0), col("blocks"))

    def components(self) -> DataFrame:
        """Return the connected components of ``all_links``, skipping most comparisons within large clusters.

        The first pass joins each block only with itself and its two neighbours, which connects most of a cluster.
        The largest component of each large bucket is then marked ``settled``. Further links within it are redundant,
        so the second pass compares only pairs that include at least one of the bucket's other sets.
        """
        block_assignments = self._in_blocks(self._visits)
        block = col("block")
        initial_components = materialise(
            _find_components(
                self._links(
                    block_assignments,
                    greatest(block - 1, lit(0)),
                    least(block + 2, "blocks"),
                )
            )
        )
        large_buckets = block_assignments.filter(col("blocks") > 2).select(
            self._visits.columns
        )
        large_buckets = materialise(
            large_buckets.join(initial_components, "key", "left")
        )
        if large_buckets.isEmpty():
            return initial_components
        component_sizes = (
            large_buckets.dropna(subset="component")
            .groupBy("home", "component")
            .count()
        )
        largest_components = component_sizes.groupBy("home").agg(
            F.max(struct("count", "component"))["component"].alias("largest")
        )
        is_settled = coalesce(col("component") == col("largest"), lit(False))
        flagged_assignments = materialise(
            salted_join(large_buckets, largest_components, "home").withColumn(
                "settled", is_settled
            )
        )
        end_block = when(col("settled"), col("open_blocks")).otherwise(col("blocks"))
        remaining_links = self._links(
            self._in_blocks(flagged_assignments), lit(0), end_block
        )
        return (
            initial_components
            if remaining_links.isEmpty()
            else _find_components(
                remaining_links.select("key", "root").union(initial_components)
            )
        )

    def _in_blocks(self, assignments: DataFrame) -> DataFrame:
        """Assign each row a ``block`` out of its bucket's ``blocks``. The first ``open_blocks`` hold the unsettled sets."""
        is_settled = col("settled")
        row_hash = xxhash64("key", "home")

        def count_blocks(condition: Column) -> Column:
            n_sets = count_if(condition)
            n_shingles = F.sum(when(condition, col("size")).otherwise(0))
            return ceil(
                greatest(
                    n_sets / self._block_sets,
                    least(n_shingles / _SHINGLES_PER_BLOCK, n_sets),
                )
            )

        block_counts = assignments.groupBy("home").agg(
            count_blocks(~is_settled),
            count_blocks(~is_settled) + count_blocks(is_settled),
        )
        with_counts = salted_join(
            assignments, block_counts.toDF("home", "open_blocks", "blocks"), "home"
        )
        settled_block = col("open_blocks") + pmod(
            row_hash, col("blocks") - col("open_blocks")
        )
        return with_counts.withColumn(
            "block",
            when(is_settled, settled_block).otherwise(pmod(row_hash, "open_blocks")),
        )

    def _links(
        self, block_assignments: DataFrame, start_block: Column, end_block: Column
    ) -> DataFrame:
        """Join each block with its bucket's blocks in ``[start_block, end_block)``. The pairing must be symmetric."""
        threshold = self._threshold
        schema = arrow_schema(_LINKS_SCHEMA)
        block_ranges = block_assignments.select(
            "key",
            "home",
            "owned",
            "block",
            start_block.alias("first"),
            (end_block - 1).alias("last"),
        )
        replicated_sets = block_ranges.join(self._linkable, "key").withColumn(
            "other", explode(sequence("first", "last"))
        )
        pair_columns = {
            "low_block": least("block", "other"),
            "high_block": greatest("block", "other"),
        }
        block_pairs = (
            replicated_sets.withColumns(pair_columns)
            .drop("first", "last", "other")
            .groupBy("home", *pair_columns)
        )
        return materialise(
            block_pairs.applyInArrow(
                lambda pair: pa.table(
                    to_batch(_link_similar_sets(pair, threshold), schema)
                ),
                _LINKS_SCHEMA,
            )
        )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.select("key", "root").toDF("source", "target")
    ).toDF("key", "component")


def _with_representatives(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Add each text's cluster representative as ``leader``: the ``first_id`` and ``key`` of the text with the lowest id."""
    texts = sets.drop("shingles").withColumn(
        "rank", struct(col("first_id").isNull(), "first_id", "key")
    )
    members = materialise(components.join(texts.select("key", "rank"), "key"))
    representatives = members.groupBy("component").agg(F.min("rank").alias("leader"))
    representative_by_key = salted_join(
        members.select("key", "component"), representatives, "component"
    )
    return texts.join(representative_by_key, "key", "left").withColumn(
        "leader", coalesce("leader", "rank")
    )


def _prefix_length(overlap_ratio: Fraction) -> Column:
    """Return the length of the ``shingles`` prefix that intersects any subset covering at least ``overlap_ratio`` of the set."""
    min_overlap = call_function(
        "div",
        col("size") * overlap_ratio.numerator + overlap_ratio.denominator - 1,
        lit(overlap_ratio.denominator),
    )
    return (size("shingles") - min_overlap + 1).cast("int")


def _visits(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's ``key`` and ``size`` once per bucket (``home``), with its prefix tokens in that bucket (``owned``)."""
    # The overlap covers more of the smaller set in a pair, so its first common token falls within a shorter prefix.
    index_prefix_length = _prefix_length(2 * threshold / (1 + threshold)).alias("early")
    prefixes = sets.select(
        "key",
        "size",
        index_prefix_length,
        F.slice("shingles", 1, _prefix_length(threshold)).alias("prefix"),
    )
    postings = prefixes.select(
        "key", "size", "early", posexplode("prefix").alias("position", "token")
    )
    token_buckets = postings.groupBy("token").agg(
        F.min(xxhash64("key")).alias("home"),
        ((count("*") > 1) & bool_or(col("position") < col("early"))).alias("may_link"),
    )
    bucketed_postings = salted_join(
        postings, token_buckets.filter("may_link"), "token"
    ).dropna(subset="home")
    return bucketed_postings.groupBy("key", "size", "home").agg(
        collect_list("token").alias("owned")
    )


def _link_similar_sets(block_pair: pa.Table, threshold: Fraction) -> list:
    """Return each linked set's key, the key of its component root within this block pair, and its link count."""
    block_pair = block_pair.sort_by([("size", "ascending"), ("key", "ascending")])
    sizes, copies, blocks = (
        block_pair[name].to_numpy() for name in ("size", "copies", "block")
    )
    tokens, bucket_tokens = (
        pc.list_flatten(block_pair[name]).to_numpy() for name in ("shingles", "owned")
    )
    join = SkippingJoin(
        sizes,
        pc.list_value_length(block_pair["shingles"]).to_numpy(),
        tokens,
        bucket_tokens,
        threshold,
    )
    low_block = block_pair["low_block"][0].as_py()
    high_block = block_pair["high_block"][0].as_py()

    link_counts = np.zeros(len(block_pair), np.int64)
    roots = np.arange(len(block_pair))
    for probe_block, index_block in {(low_block, high_block), (high_block, low_block)}:
        for probe, matches in join.links(blocks == probe_block, blocks == index_block):
            link_counts[probe] += copies[matches].sum()
            link_counts[matches] += copies[probe]
            if (roots[matches] != roots[probe]).any():
                roots_to_merge = roots[np.append(matches, probe)]
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    keys = block_pair["key"].combine_chunks()
    linked_indices = np.flatnonzero(link_counts)
    return [
        keys.take(linked_indices),
        keys.take(roots[linked_indices]),
        link_counts[linked_indices],
    ]
