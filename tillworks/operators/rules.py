"""Association rule mining, filtering and evaluation.

In addition to ``support``, ``confidence`` and ``lift``, each mined rule includes the underlying
basket counts, so that downstream thresholds can be evaluated exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.defaults import MIN_CONFIDENCE, MIN_LIFT, MIN_SUPPORT
from tillworks.functions import ratios
from tillworks.functions.dates import days_interval
from tillworks.functions.itemsets import select_by_mask, sorted_set
from tillworks.operators.baskets import (
    basket_lines,
    nullify_other_items,
    join_on_containment,
)
from tillworks.operators.cleaning import drop_undated
from tillworks.operators.itemsets import frequent_itemsets, with_split_masks
from tillworks.operators.joins import Dimension, lookup
from tillworks.operators.segmentation import with_segment
from tillworks.session import checkpoint, checkpoint_observed

SIDES = ("antecedent_items", "consequent_items")
RULE_METRICS = ("support", "confidence", "lift")
RULE_COLUMNS = (*SIDES, *RULE_METRICS)
_COUNT_COLUMNS = (
    "baskets",
    "antecedent_baskets",
    "consequent_baskets",
    "total_baskets",
)


def association_rules(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Generate unfiltered rules from every split of each itemset into two non-empty sides.

    An itemset of size k has ``2 ** k - 2`` splits, which are distributed across tasks as needed.
    """
    splits = with_split_masks(itemsets, "items").select(
        *by,
        select_by_mask("items", "mask").alias("antecedent_items"),
        select_by_mask("items", F.bitwise_not("mask")).alias("consequent_items"),
        "baskets",
        "total_baskets",
    )
    return _with_rule_metrics(
        splits, Dimension.of(itemsets.select(*by, "items", "baskets")), by
    )


def _with_rule_metrics(
    rules: DataFrame, counts: Dimension, by: Sequence[str] = ()
) -> DataFrame:
    """Join the basket count for each side of a rule and compute support, confidence and lift."""
    for side in ("antecedent", "consequent"):
        renamed = counts.select(
            *by, **{f"{side}_items": "items", f"{side}_baskets": "baskets"}
        )
        rules = renamed.join_onto(rules, [*by, f"{side}_items"])
    return rules.select(
        *by,
        *SIDES,
        F.try_divide("baskets", "total_baskets").alias("support"),
        F.try_divide("baskets", "antecedent_baskets").alias("confidence"),
        ratios.lift(*_COUNT_COLUMNS).alias("lift"),
        *_COUNT_COLUMNS,
    )


def is_strong(
    min_lift: float = MIN_LIFT, min_confidence: float = MIN_CONFIDENCE
) -> Column:
    """Return a predicate for ``lift >= min_lift`` and ``confidence > min_confidence``."""
    is_confident = ratios.ratio_above("baskets", "antecedent_baskets", min_confidence)
    return is_confident & ratios.lift_at_least(*_COUNT_COLUMNS, min_lift)


def filter_rules(
    rules: DataFrame, min_lift: float = MIN_LIFT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Filter to strong rules. Rules read from a file have no counts, so their metrics are used."""
    if set(_COUNT_COLUMNS) <= set(rules.columns):
        return rules.filter(is_strong(min_lift, min_confidence))
    return rules.filter(
        (F.col("lift") >= min_lift) & (F.col("confidence") > min_confidence)
    )


def strong_rules(
    itemsets: DataFrame,
    min_lift: float = MIN_LIFT,
    min_confidence: float = MIN_CONFIDENCE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the strong :func:`association_rules`, checkpointed for reuse."""
    return checkpoint(
        filter_rules(association_rules(itemsets, by), min_lift, min_confidence)
    )


def basket_rules(
    lines: DataFrame,
    item: str = "description",
    min_support: float = MIN_SUPPORT,
    min_lift: float = MIN_LIFT,
    min_confidence: float = MIN_CONFIDENCE,
    min_baskets: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Mine strong rules from clean lines, treating each invoice as a basket.

    With ``by``, each group is mined separately, and lines with a null group key are excluded.
    """
    basket_items = basket_lines(lines, item=item, by=by)
    itemsets = frequent_itemsets(basket_items, min_support, min_baskets, by)
    return strong_rules(itemsets, min_lift, min_confidence, by)


def rules_by_segment(
    lines: DataFrame,
    segments: DataFrame,
    overall_rules: DataFrame,
    min_baskets: int = 10,
) -> DataFrame:
    """Mine rules per segment; ``also_overall`` flags those also found in ``overall_rules``."""
    labelled = with_segment(
        lines.select("customer_id", "invoice", "description"), segments
    )
    segment_rules = basket_rules(labelled, min_baskets=min_baskets, by=["segment"])
    overall_flags = overall_rules.select(*SIDES, F.lit(True).alias("also_overall"))
    flagged = segment_rules.join(overall_flags, list(SIDES), "left").fillna(
        {"also_overall": False}
    )
    return flagged.select("segment", *RULE_COLUMNS, "also_overall")


def prune_redundant(rules: DataFrame, min_gain: float = 0.05) -> DataFrame:
    """Keep mined rules whose confidence exceeds every simpler rule's by at least ``min_gain``.

    A rule is simpler if it has the same consequents and a proper subset of the antecedents.
    ``simpler_confidence`` is the maximum confidence among those rules.
    """
    simpler_rules = rules.select(
        F.col("antecedent_items").alias("fewer_items"),
        "consequent_items",
        F.struct("baskets", "antecedent_baskets", "confidence").alias("simpler"),
    )
    gain = ratios.wide_product(
        "baskets", "simpler.antecedent_baskets"
    ) - ratios.wide_product("simpler.baskets", "antecedent_baskets")
    denominator = ratios.wide_product(
        "antecedent_baskets", "simpler.antecedent_baskets"
    )
    subsets = with_split_masks(rules, "antecedent_items")
    subsets = subsets.withColumn(
        "fewer_items", select_by_mask("antecedent_items", "mask")
    )
    return (
        lookup(subsets, simpler_rules, ["fewer_items", "consequent_items"])
        .unionByName(rules, allowMissingColumns=True)
        .groupBy(*RULE_COLUMNS)
        .agg(
            F.max("simpler.confidence").alias("simpler_confidence"),
            F.count_if(~ratios.ratio_at_least(gain, denominator, min_gain)).alias(
                "too_close"
            ),
        )
        .filter(F.col("too_close") == 0)
        .drop("too_close")
    )


def threshold_sweep(
    basket_items: DataFrame,
    support_percents: Sequence[int] = (1, 2, 3, 5),
    confidence_percents: Sequence[int] = (30, 50, 70),
) -> DataFrame:
    """Count the itemsets, rules and antecedent products for each pair of thresholds.

    Baskets are mined once at the lowest support, and the result is filtered for each pair.
    """
    itemsets = frequent_itemsets(basket_items, min(support_percents) / 100)
    rules = filter_rules(
        association_rules(itemsets), min_confidence=min(confidence_percents) / 100
    )
    grid_cols = ["support_percent", "confidence_percent"]

    def with_thresholds(df: DataFrame) -> DataFrame:
        supports = df.withColumn(
            grid_cols[0], F.explode(F.lit(sorted(set(support_percents))))
        )
        return supports.withColumn(
            grid_cols[1], F.explode(F.lit(sorted(set(confidence_percents))))
        )

    scaled_count = F.col("baskets") * 100
    is_frequent = scaled_count >= F.col("support_percent") * F.col("total_baskets")
    is_confident = scaled_count > F.col("confidence_percent") * F.col(
        "antecedent_baskets"
    )
    grid = with_thresholds(basket_items.sparkSession.range(1, numPartitions=1)).select(
        *grid_cols
    )
    filtered_itemsets = (
        with_thresholds(itemsets).filter(is_frequent).select(*grid_cols, "baskets")
    )
    filtered_rules = with_thresholds(rules).filter(is_frequent & is_confident)
    antecedents = F.posexplode("antecedent_items").alias("place", "product")
    return (
        grid.unionByName(filtered_itemsets, allowMissingColumns=True)
        .unionByName(
            filtered_rules.select(*grid_cols, antecedents), allowMissingColumns=True
        )
        .groupBy(*grid_cols)
        .agg(
            F.count("baskets").alias("itemsets"),
            F.count_if(F.col("place") == 0).alias("rules"),
            F.count_distinct("product").alias("products"),
        )
    )


def evaluate_rules(rules: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Recompute rule counts and metrics on ``basket_items``. Division by zero yields null."""
    rule_items = F.sort_array(F.concat(*SIDES))
    itemsets = rules.select(
        F.explode(F.array(*SIDES, rule_items)).alias("items")
    ).distinct()
    patterns, observed = checkpoint_observed(
        nullify_other_items(basket_items, rules, *SIDES)
        .groupBy("invoice")
        .agg(sorted_set("item").alias("held"))
        .groupBy("held")
        .agg(F.count("*").alias("weight")),
        total=F.zeroifnull(F.sum("weight")),
    )
    counts = Dimension.of(
        join_on_containment(patterns, itemsets, "held", "items")
        .unionByName(itemsets, allowMissingColumns=True)
        .groupBy("items")
        .agg(F.zeroifnull(F.sum("weight")).alias("baskets"))
    )
    total = F.lit(observed["total"]).cast("bigint").alias("total_baskets")
    rule_counts = counts.join_onto(
        rules.select(*SIDES, rule_items.alias("items"), total), "items"
    )
    return _with_rule_metrics(rule_counts, counts)


def backtest(
    lines: DataFrame,
    holdout_days: int = 365,
    min_support: float = MIN_SUPPORT,
    min_lift: float = MIN_LIFT,
    min_confidence: float = MIN_CONFIDENCE,
    min_baskets: int = 10,
) -> DataFrame:
    """Mine rules on data before the last ``holdout_days`` and evaluate them on the holdout."""
    train, holdout = _split_baskets(lines, holdout_days)
    itemsets = frequent_itemsets(train, min_support, min_baskets)
    rules = strong_rules(itemsets, min_lift, min_confidence)
    is_frequent = ratios.ratio_at_least("baskets", "total_baskets", min_support)
    holdout_metrics = evaluate_rules(rules, holdout).select(
        *SIDES,
        *(F.col(metric).alias(f"later_{metric}") for metric in RULE_METRICS),
        (is_frequent & is_strong(min_lift, min_confidence)).alias("still_holds"),
    )
    return rules.select(*RULE_COLUMNS).join(holdout_metrics, list(SIDES))


def _split_baskets(lines: DataFrame, holdout_days: int) -> tuple[DataFrame, DataFrame]:
    """Split dated basket lines into training and holdout sets by each basket's earliest line.

    Lines are assigned by their own date, except on the few invoices that span the cutoff. Looking
    up only those invoices avoids shuffling all lines.
    """
    dated = drop_undated(lines).select("invoice", "description", "invoice_date")
    invoice_date = F.col("invoice_date")
    date_ranges = checkpoint(
        dated.groupBy("invoice").agg(
            F.min(F.when(F.col("description").isNotNull(), invoice_date)).alias(
                "opened"
            ),
            F.max(invoice_date).alias("closed"),
        )
    )
    cutoff = date_ranges.agg(F.max("closed")).scalar() - days_interval(holdout_days)
    boundary_invoices = date_ranges.filter(
        (F.col("opened") <= cutoff) & (F.col("closed") > cutoff)
    )
    joined = lookup(
        dated, boundary_invoices.select("invoice", "opened"), "invoice", "left"
    )
    is_train = F.coalesce("opened", invoice_date) <= cutoff
    return basket_lines(joined.filter(is_train)), basket_lines(joined.filter(~is_train))
