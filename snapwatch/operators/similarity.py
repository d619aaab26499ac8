"""Set similarity join between the recipes of removed and current disclosures.

A recipe is a disclosure's set of (CAS number, percent of job) items. The join is exact, but prunes
most pairs before comparing them:

1. Identical recipes are deduplicated and compared once, through one representative.
2. Prefix filtering: two similar recipes must overlap among their least frequent items, so frequent
   items such as water and sand do not generate candidate pairs.
3. Typically sized recipes are joined on signatures of two rare items, which remain selective as
   the registry grows and single items become less so.
4. Length filtering: recipes are paired only if their sizes allow the required overlap.

The remaining candidate pairs are verified by counting their common items.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    log,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from snapwatch.functions.hashing import hash_sum, row_hash
from snapwatch.operators.running import preceding_count, with_running_aggregates
from snapwatch.operators.series import SnapshotSeries, date_literal, filter_keyed_rows
from snapwatch.operators.skew import lookup, tiled_join
from snapwatch.operators.timeline import find_removed_disclosures
from snapwatch.schema import DISCLOSURE_KEY
from snapwatch.session import checkpoint

_ITEM_COLUMNS = ("cas_number", "percent_of_job")
# Larger recipes would generate too many two-item signatures, so they use single-item signatures.
_MAX_SIZE_FOR_PAIR_SIGNATURES = 64
_SIZE_CLASS_RATIO = 1.1


def similar_refilings(series: SnapshotSeries, threshold: float = 0.6) -> DataFrame:
    """Pair removed and current disclosures whose recipes have Jaccard `similarity` >= `threshold`."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_jaccard = Fraction(str(threshold))
    items = checkpoint(_get_last_seen_items(series))
    recipes = checkpoint(
        items.groupBy(*DISCLOSURE_KEY, "is_current")
        .agg(hash_sum("item").alias("digest"), count("*").alias("size"))
        .select(*DISCLOSURE_KEY, struct("is_current", "size", "digest").alias("recipe"))
    )
    ranked = checkpoint(_rank_items_by_frequency(items, recipes))
    matches = checkpoint(
        _verify_candidate_pairs(
            checkpoint(_generate_candidate_pairs(ranked, min_jaccard)),
            ranked,
            min_jaccard,
        )
    )

    old_recipes = recipes.toDF(*DISCLOSURE_KEY, "old")
    new_recipes = recipes.toDF("new_api_number", "new_upload_key", "new")
    matches_with_old_keys = checkpoint(
        tiled_join(matches, old_recipes.filter("NOT old.is_current"), ["old"])
    )
    return tiled_join(
        matches_with_old_keys, new_recipes.filter("new.is_current"), ["new"]
    ).select(*DISCLOSURE_KEY, "new_api_number", "new_upload_key", "similarity")


def _get_last_seen_items(series: SnapshotSeries) -> DataFrame:
    """Return each disclosure's distinct items from the last snapshot that contains it."""
    historical_rows = series.only(series.dates[:-1]).rows
    join_keys = [*DISCLOSURE_KEY, "snapshot_date"]
    removed_rows = lookup(
        historical_rows,
        find_removed_disclosures(series),
        join_keys,
        "left_semi",
        rescan=True,
    )
    is_current = col("snapshot_date") == date_literal(series.latest)
    return (
        removed_rows.unionByName(filter_keyed_rows(series.current()))
        .filter((col("cas_number") != "") & (col("percent_of_job") != ""))
        .select(
            *DISCLOSURE_KEY,
            is_current.alias("is_current"),
            row_hash(_ITEM_COLUMNS).alias("item"),
        )
        .distinct()
    )


def _rank_items_by_frequency(items: DataFrame, recipes: DataFrame) -> DataFrame:
    """Rank each distinct recipe's items by descending frequency, keeping those on both sides."""
    representatives = (
        recipes.groupBy("recipe")
        .agg(F.min(struct(*DISCLOSURE_KEY)).alias("owner"))
        .select("recipe", "owner.*")
    )
    on_both_sides = bool_or("is_current") & ~bool_and("is_current")
    frequencies = (
        items.groupBy("item")
        .agg(count("*").alias("spread"), on_both_sides.alias("on_both_sides"))
        .filter("on_both_sides")
    )
    shared_items = lookup(
        lookup(items, frequencies, ["item"], rescan=True),
        representatives,
        DISCLOSURE_KEY,
    )
    return with_running_aggregates(
        shared_items.select("recipe", "item", "spread"),
        ["recipe"],
        [desc("spread"), "item"],
        rank=preceding_count(),
    )


def _min_overlap(min_jaccard: Fraction) -> Column:
    """Return the minimum number of items a recipe must share with another to meet the threshold."""
    return expr(
        f"(recipe.size * {min_jaccard.numerator} - 1) div {min_jaccard.denominator} + 1"
    )


def _build_signatures(ranked: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Build the prefix signatures used as join keys for candidate generation.

    `reach` is an upper bound on the overlap of two recipes if the signature holds their rarest
    shared items.
    """
    size = col("recipe.size")
    rank = col("rank")
    min_overlap = _min_overlap(min_jaccard)
    can_match_large = (
        size * min_jaccard.denominator
        > _MAX_SIZE_FOR_PAIR_SIGNATURES * min_jaccard.numerator
    )
    single_signatures = ranked.filter(
        (rank >= min_overlap - 1) & (can_match_large | (min_overlap == 1))
    ).select("recipe", xxhash64("item").alias("signature"), (rank + 1).alias("reach"))
    pair_signatures = (
        ranked.filter(
            (rank >= min_overlap - 2) & (size <= _MAX_SIZE_FOR_PAIR_SIGNATURES)
        )
        .groupBy("recipe")
        .agg(sort_array(collect_list(struct("rank", "item"))).alias("prefix"))
        .select("*", posexplode("prefix").alias("index", "rarest"))
        .withColumn("second", explode(F.slice("prefix", 1, col("index"))))
        .select(
            "recipe", xxhash64("rarest.item", "second.item"), col("second.rank") + 2
        )
    )
    return single_signatures.union(pair_signatures)


def _meets_threshold(overlap: Column, min_jaccard: Fraction) -> Column:
    """Check whether recipes `old` and `new` meet the threshold given `overlap` shared items."""
    union_size = col("old.size") + col("new.size") - overlap
    return overlap * min_jaccard.denominator >= union_size * min_jaccard.numerator


def _generate_candidate_pairs(ranked: DataFrame, min_jaccard: Fraction) -> DataFrame:
    def size_bucket(size: Column) -> Column:
        return floor(log(_SIZE_CLASS_RATIO, size))

    signatures = checkpoint(_build_signatures(ranked, min_jaccard))
    size = col("recipe.size")
    min_match_size = _min_overlap(min_jaccard)
    max_total_size = expr(
        f"reach * {min_jaccard.numerator + min_jaccard.denominator} div {min_jaccard.numerator}"
    )
    max_match_size = greatest(max_total_size - size, min_match_size)
    candidate_buckets = sequence(
        size_bucket(min_match_size), size_bucket(max_match_size)
    )
    old_signatures = signatures.filter("NOT recipe.is_current").select(
        "signature",
        explode(candidate_buckets).alias("size_class"),
        col("recipe").alias("old"),
        col("reach").alias("old_reach"),
    )
    new_signatures = signatures.filter("recipe.is_current").select(
        "signature",
        size_bucket(size).alias("size_class"),
        col("recipe").alias("new"),
        "reach",
    )
    return (
        tiled_join(old_signatures, new_signatures, ["signature", "size_class"])
        .filter(_meets_threshold(least("old_reach", "reach"), min_jaccard))
        .select("old", "new")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, ranked: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    items = ranked.select("recipe", "item")
    old_items = items.filter("NOT recipe.is_current").toDF("old", "item")
    new_items = items.filter("recipe.is_current").toDF("new", "item")
    overlap = col("overlap")
    return (
        tiled_join(candidates, old_items, ["old"])
        .join(new_items, ["new", "item"], "left_semi")
        .groupBy("old", "new")
        .agg(count("*").alias("overlap"))
        .filter(_meets_threshold(overlap, min_jaccard))
        .withColumn(
            "similarity", overlap / (col("old.size") + col("new.size") - overlap)
        )
    )
