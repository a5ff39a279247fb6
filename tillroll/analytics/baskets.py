"""Market basket analysis: frequent pairs, frequent itemsets and product families.

A basket is the set of stock codes in one order. All counts are exact, and no basket is excluded for
its size. When wide baskets account for most of the pairs, prefix filtering avoids fully expanding them.
"""

from fractions import Fraction
from functools import cached_property, reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import top_per_group
from tillroll.runtime.parallel import run_in_parallel
from tillroll.runtime.scratch import checkpoint, materialize
from tillroll.runtime.session import get_shuffle_partitions
from tillroll.runtime.tally import WriteMetrics

# Target number of a basket's codes per row, and the size above which a basket is considered wide.
BLOCK_SIZE = 1_024
WIDE_BASKET_THRESHOLD = 64
# Spark only pushes a top-k limit below the shuffle for k up to this value.
_MAX_DEFERRED = 1_000
# Deferral adds up to three shuffles per pair, so the ratio of wide-basket to narrow-basket pairs must exceed this.
_DEFERRAL_COST = 3


class ItemsetCounter:
    """Prepare the baskets in ``items`` for counting itemsets that occur in at least ``min_baskets`` of them.

    ``min_share`` raises that threshold to a fraction of all baskets, and ``min_overlap`` is the minimum Jaccard
    similarity of a pair. Baskets are split into blocks so that no row holds much more than ``block`` codes.

    For pair counting, each code gets an integer ID and a 64-bit signature, with each of its baskets hashed to one
    bit. A bit set in only one of two signatures implies a basket that the codes do not share, which prunes
    most pairs of rare codes before any shuffle (Sandes, Teodoro and Melo, Information Systems 2020).
    """

    def __init__(
        self,
        items: DataFrame,
        min_baskets: int,
        min_share: Fraction = Fraction(0),
        block: int = BLOCK_SIZE,
        min_overlap: Fraction = Fraction(0),
    ):
        self.block = block
        self.wide = min(block, WIDE_BASKET_THRESHOLD)
        self.min_overlap = min_overlap
        members = materialize(
            items.select("order_id", F.col("stock_code").alias("code"))
            .dropna()
            .distinct()
        )
        sizes = members.groupBy("order_id").agg(F.count("*").alias("size"))
        signature = F.expr("bit_or(shiftleft(1L, hash(order_id) & 63)) AS signature")
        codes = members.groupBy("code").agg(F.count("*").alias("support"), signature)
        codes = codes.withColumn("id", F.monotonically_increasing_id())
        is_wide = F.col("size") > self.wide
        pair_count = F.col("size") / 2 * (F.col("size") - 1)
        net_savings = F.sum(
            F.when(is_wide, pair_count).otherwise(-_DEFERRAL_COST * pair_count)
        )
        metrics = WriteMetrics(
            baskets=F.count("*"),
            wide=F.count_if(is_wide),
            saved=F.zeroifnull(net_savings),
        )
        self.sizes, self._codes = run_in_parallel(
            items.sparkSession,
            [lambda: checkpoint(sizes, metrics), lambda: materialize(codes)],
        )
        self.supports = self._codes.select("code", "support")
        self.count = metrics["baskets"]
        self.has_wide = metrics["wide"] > 0
        self._deferral_pays = metrics["saved"] > 0
        self.threshold = max(min_baskets, ceil(self.count * min_share))
        frequent = members.join(
            self._codes.filter(F.col("support") >= self.threshold), "code"
        )
        self.members = frequent.select("order_id", "code")
        entry = F.struct(F.col("id").alias("code"), "support", "signature")
        self._entries = frequent.select(
            "order_id", F.col("id").alias("code"), entry.alias("entry")
        )

    @cached_property
    def pairs(self) -> DataFrame:
        """Frequent pairs (``code_a`` < ``code_b``) with the counts ``together``, ``support_a`` and ``support_b``."""
        pair_counts = (
            self._count_with_deferral() if self._deferral_pays else self._count_all()
        )
        code_lookup = self._codes.select("id", F.struct("code", "support"))
        first = F.least("one", "other")
        second = F.greatest("one", "other")
        return (
            pair_counts.filter(F.col("together") >= self.threshold)
            .join(code_lookup.toDF("code_a", "one"), "code_a")
            .join(code_lookup.toDF("code_b", "other"), "code_b")
            .filter(self._is_enough(F.col("together")))
            .select(
                first["code"],
                second["code"],
                "together",
                first["support"],
                second["support"],
            )
            .toDF("code_a", "code_b", "together", "support_a", "support_b")
        )

    def _is_enough(self, pair_support: Column) -> Column:
        """Check whether ``one`` and ``other`` meet the support and Jaccard thresholds, given ``pair_support``."""
        union_size = F.col("one.support") + F.col("other.support") - pair_support
        overlap = self.min_overlap
        return (pair_support >= self.threshold) & (
            pair_support * overlap.denominator >= union_size * overlap.numerator
        )

    def _count(self, occurrences: DataFrame) -> DataFrame:
        """Count the occurrences of each pair, pruning pairs whose signatures show they cannot meet the thresholds."""

        def upper_bound(code: Column, partner: Column) -> Column:
            return code["support"] - F.bit_count(
                code["signature"].bitwiseAND(F.bitwise_not(partner["signature"]))
            )

        left, right = F.col("one"), F.col("other")
        candidates = occurrences.filter(
            self._is_enough(F.least(upper_bound(left, right), upper_bound(right, left)))
        )
        keys = F.least("one.code", "other.code").alias("code_a"), F.greatest(
            "one.code", "other.code"
        ).alias("code_b")
        return candidates.groupBy(*keys).agg(F.count("*").alias("together"))

    @cached_property
    def _wide_sizes(self) -> DataFrame:
        return materialize(self.sizes.filter(F.col("size") > self.wide))

    def _narrow_blocks(self) -> DataFrame:
        narrow = (
            self._entries.join(self._wide_sizes, "order_id", "left_anti")
            if self.has_wide
            else self._entries
        )
        return (
            _repartition_for_explode(narrow, "order_id")
            .groupBy("order_id")
            .agg(F.collect_list("entry").alias("codes"))
        )

    def _count_all(self) -> DataFrame:
        if not self.has_wide:
            return self._count(_explode_pairs(self._narrow_blocks()))
        return self._count_with_wide(
            materialize(self._entries.join(self._wide_sizes, "order_id"))
        )

    def _count_with_wide(self, wide_entries: DataFrame) -> DataFrame:
        """Count the pairs in all narrow baskets, plus the pairs among ``wide_entries``."""
        block_no = F.pmod(F.xxhash64("code"), F.ceil(F.col("size") / self.block)).alias(
            "block_no"
        )
        blocks = wide_entries.groupBy("order_id", "size", block_no).agg(
            F.collect_list("entry").alias("codes")
        )
        intra_block_pairs = _explode_pairs(
            self._narrow_blocks().select("codes").union(blocks.select("codes"))
        )
        return self._count(intra_block_pairs.union(self._pairs_across(blocks)))

    def _count_with_deferral(self) -> DataFrame:
        """Count pairs with a prefix filter (Chaudhuri, Ganti and Kaushik, ICDE 2006).

        Each code defers at most ``threshold - 1`` of its widest baskets. Neither code of a frequent pair
        can then defer their narrowest shared basket, so the pair is still generated as a candidate.
        Deferred baskets are checked only for candidate pairs.
        """
        wide = materialize(self._entries.join(self._wide_sizes, "order_id"))
        widest = top_per_group(
            wide,
            ["code"],
            [F.desc("size"), "order_id"],
            min(self.threshold - 1, _MAX_DEFERRED),
        )
        deferred = checkpoint(widest.select("order_id", "code"))
        non_deferred = materialize(
            wide.join(deferred, ["order_id", "code"], "left_anti")
        )
        partial_counts = self._count_with_wide(non_deferred)

        deferred_by_code = deferred.groupBy("code").agg(
            F.collect_list("order_id").alias("pending")
        )
        pending = materialize(
            deferred_by_code.join(wide.groupBy("code").count(), "code")
        )
        # A pair's extra support is bounded by the larger deferred count and by each code's wide-basket count.
        max_deferred = F.greatest(F.array_size("pending_a"), F.array_size("pending_b"))
        max_extra_support = F.least(
            max_deferred, F.zeroifnull("wide_a"), F.zeroifnull("wide_b")
        )
        candidates = checkpoint(
            partial_counts.join(
                pending.toDF("code_a", "pending_a", "wide_a"), "code_a", "left"
            )
            .join(pending.toDF("code_b", "pending_b", "wide_b"), "code_b", "left")
            .filter(F.col("together") + max_extra_support >= self.threshold)
        )

        def probe_deferred(side: str, other_col: str, entries: DataFrame) -> DataFrame:
            probes = candidates.select(
                "code_a", "code_b", F.explode(f"pending_{side}").alias("order_id")
            )
            members = entries.select("order_id", F.col("code").alias(other_col))
            return probes.join(members, ["order_id", other_col], "left_semi").select(
                "code_a", "code_b", F.lit(1)
            )

        return (
            candidates.select("code_a", "code_b", "together")
            .union(probe_deferred("a", "code_b", wide))
            .union(probe_deferred("b", "code_a", non_deferred))
            .groupBy("code_a", "code_b")
            .agg(F.sum("together").alias("together"))
        )

    def _pairs_across(self, blocks: DataFrame) -> DataFrame:
        """Generate each basket's cross-block pairs. Joining on the block pair distributes the work across tasks."""
        block_no = F.col("block_no")
        last_block_no = F.ceil(F.col("size") / self.block) - 1
        lower = blocks.filter(block_no < last_block_no).select(
            "order_id",
            block_no.alias("low"),
            F.explode(F.sequence(block_no + 1, last_block_no)).alias("high"),
            "codes",
        )
        upper = blocks.filter(block_no > 0).select(
            "order_id",
            F.explode(F.sequence(F.lit(0), block_no - 1)).alias("low"),
            block_no.alias("high"),
            F.col("codes").alias("others"),
        )
        join_keys = ["order_id", "low", "high"]
        tiles = _repartition_for_explode(lower, *join_keys).join(
            upper.hint("merge"), join_keys
        )
        return tiles.select(F.explode("codes").alias("one"), "others").select(
            "one", F.explode("others").alias("other")
        )


def _repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the full shuffle partition count, since even a small input explodes into many pairs."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _explode_pairs(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select("codes", F.posexplode("codes").alias("place", "one"))
    return exploded.select(
        "one", F.explode(F.slice("codes", 1, F.col("place"))).alias("other")
    )


def find_basket_pairs(
    items: DataFrame, min_baskets: int = 5, block: int = BLOCK_SIZE
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` orders, with confidence and lift."""
    counter = ItemsetCounter(items, min_baskets, block=block)
    confidence_ab, confidence_ba = (
        F.col("together") / F.col(f"support_{side}") for side in "ab"
    )
    return counter.pairs.select(
        "code_a",
        "code_b",
        "together",
        confidence_ab.alias("confidence_ab"),
        confidence_ba.alias("confidence_ba"),
        (confidence_ab * counter.count / F.col("support_b")).alias("lift"),
    )


def find_frequent_itemsets(
    items: DataFrame,
    min_baskets: int = 10,
    min_share: Fraction = Fraction(1, 1000),
    max_size: int = 4,
    block: int = BLOCK_SIZE,
) -> DataFrame:
    """Return frequent itemsets of two to ``max_size`` products.

    Itemsets are extended one code at a time, and only by a code that forms a frequent itemset with all but
    their last code (Apriori), so baskets are probed for candidates rather than expanded into all subsets.
    Codes are added in ascending order of support, so the most frequent products have the fewest extensions.
    """
    counter = ItemsetCounter(items, min_baskets, min_share, block)
    first, second = (
        select_fn(
            *(
                F.struct(
                    F.col(f"support_{s}").alias("support"),
                    F.col(f"code_{s}").alias("code"),
                )
                for s in "ab"
            )
        )
        for select_fn in (F.least, F.greatest)
    )
    pairs = counter.pairs.select(
        F.array(first["code"]).alias("prefix"), second["code"].alias("code"), "together"
    )
    levels = [materialize(pairs)]
    successors = levels[0].select(F.col("prefix")[0].alias("last"), "code")
    itemset = F.array_append("prefix", F.col("code")).alias("prefix")

    def match_candidates(prefix_baskets: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the baskets that contain both a candidate's prefix and its extension code."""
        probes = prefix_baskets.join(candidates.select("prefix", "code"), "prefix")
        return probes.join(counter.members, ["order_id", "code"], "left_semi")

    matches = match_candidates(
        counter.members.select("order_id", F.array("code").alias("prefix")), levels[0]
    )
    while len(levels) + 1 < max_size and not levels[-1].isEmpty():
        frequent = levels[-1].select("prefix", "code")
        candidates = (
            frequent.withColumnRenamed("code", "last")
            .join(successors, "last")
            .join(frequent, ["prefix", "code"], "left_semi")
            .select(F.array_append("prefix", F.col("last")).alias("prefix"), "code")
        )
        matches = match_candidates(matches.select("order_id", itemset), candidates)
        if len(levels) + 2 < max_size:
            matches = materialize(matches)
        counts = matches.groupBy("prefix", "code").agg(F.count("*").alias("together"))
        levels.append(
            materialize(counts.filter(F.col("together") >= counter.threshold))
        )

    return reduce(DataFrame.unionByName, levels).select(
        F.array_join(F.sort_array(itemset), "|").alias("itemset"),
        F.size(itemset).alias("set_size"),
        F.col("together").alias("baskets"),
        (F.col("together") / counter.count).alias("support"),
    )


def find_product_families(
    items: DataFrame, min_baskets: int = 5, min_overlap: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Group products into connected components of frequent pairs with Jaccard similarity >= ``min_overlap``."""
    counter = ItemsetCounter(items, min_baskets, min_overlap=min_overlap)
    edges = checkpoint(
        counter.pairs.select(F.col("code_a").alias("a"), F.col("code_b").alias("b"))
    )
    degrees = (
        edges.select(F.explode(F.array("a", "b")).alias("code")).groupBy("code").count()
    )
    codes = checkpoint(
        counter.supports.join(
            connected_components(edges).toDF("code", "component"), "code", "left"
        )
        .join(degrees, "code", "left")
        .select(
            F.col("code").alias("stock_code"),
            F.coalesce("component", "code").alias("family_code"),
            F.zeroifnull("count").alias("link_count"),
        )
    )
    sizes = codes.groupBy("family_code").agg(F.count("*").alias("family_size"))
    families = lookup_join(codes, sizes, ["family_code"], "inner")
    return families.select("stock_code", "family_code", "family_size", "link_count")
