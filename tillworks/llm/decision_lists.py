"""Decision lists trained by sequential covering and applied as a single ``CASE`` expression.

Implements incremental reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995). Each rule is
grown on two thirds of the examples and pruned on the other third; the examples it covers are then
removed. Each step is one aggregation over all remaining examples. Only a histogram is collected to
the driver, with at most one row per feature and bin of the threshold grid.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Candidate thresholds lie between log-scale bins, giving a resolution of about 10%.
_GRID_STEPS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Condition:
    """The predicate ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions whose string form is valid Spark SQL."""

    conditions: tuple[Condition, ...] = ()

    def column(self) -> Column:
        return reduce(
            and_, (condition.column() for condition in self.conditions), F.lit(True)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule]) -> Column:
    """Return the SQL text of the first rule that matches each row, or null if none does."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.column(), str(rule))
    return case_expr


def learn_rules(
    examples: DataFrame,
    features: Sequence[str],
    target: Column,
    in_pruning_set: Column,
    min_precision: float = 0.7,
) -> list[Rule]:
    """Learn rules that predict ``target`` and return them in the order they were learnt.

    Features must be finite and non-null. ``in_pruning_set`` flags the examples used for pruning.
    Training stops at the first rule whose Laplace-corrected precision does not exceed
    ``min_precision``, so a single outlier does not produce a rule. No rules are returned unless
    both classes are present. Ties between conditions are broken by the widest margin.
    """
    remaining = examples.select(
        *features, target.alias("_target"), in_pruning_set.alias("_pruning")
    )
    rules: list[Rule] = []
    while (
        grown_rule := _grow_rule(remaining.filter(~F.col("_pruning")), features)
    ).conditions:
        rule, precision = _prune_rule(remaining, grown_rule)
        if precision <= min_precision:
            break
        rules.append(rule)
        remaining = remaining.filter(~rule.column())
    return rules


def _grow_rule(examples: DataFrame, features: Sequence[str]) -> Rule:
    """Greedily add conditions by FOIL gain until the rule is pure or no split improves it."""
    rule = Rule()
    while splits := list(
        _candidate_splits(_histogram(examples.filter(rule.column()), features))
    ):
        best = max(splits, key=lambda split: (split.gain, split.margin))
        rule = Rule((*rule.conditions, best.condition))
        if not best.misses:
            break
    return rule


@dataclass(frozen=True)
class _Split:
    condition: Condition
    gain: float
    margin: float
    misses: int


def _histogram(examples: DataFrame, features: Sequence[str]) -> list[Row]:
    values = examples.select(
        "_target", *(F.col(name).cast("double") for name in features)
    )
    value = F.col("value")
    bin_index = F.floor(F.log2(F.abs(value)) * _GRID_STEPS_PER_DOUBLING)
    bins = (
        values.unpivot("_target", list(features), "feature", "value")
        .groupBy("feature", F.signum(value), bin_index)
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.count_if("_target").alias("hits"),
            F.count("*").alias("rows"),
        )
    )
    return sorted(bins.collect(), key=lambda row: (row.feature, row.low))


def _candidate_splits(histogram: list[Row]) -> Iterator[_Split]:
    """Yield every split between adjacent non-empty bins that improves precision."""
    for feature, group in groupby(histogram, key=lambda row: row.feature):
        bins = list(group)
        total_positives = sum(row.hits for row in bins)
        total_rows = sum(row.rows for row in bins)
        positives_below = rows_below = 0
        for lower, upper in pairwise(bins):
            positives_below = positives_below + lower.hits
            rows_below = rows_below + lower.rows
            threshold = _round_number_between(lower.high, upper.low)
            margin = (upper.low - lower.high) / (abs(upper.low) + abs(lower.high))
            for above, positives, rows in (
                (False, positives_below, rows_below),
                (True, total_positives - positives_below, total_rows - rows_below),
            ):
                if positives * total_rows > total_positives * rows:
                    gain = positives * math.log2(
                        positives * total_rows / (total_positives * rows)
                    )
                    yield _Split(
                        Condition(feature, above, threshold),
                        gain,
                        margin,
                        rows - positives,
                    )


def _round_number_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    in_range = (
        value for value in candidates if abs(value - midpoint) <= (high - low) / 4
    )
    return next((value for value in in_range if value < high), low)


def _prune_rule(examples: DataFrame, grown_rule: Rule) -> tuple[Rule, float]:
    """Return the rule prefix with the lowest pruning-set error, and its precision on all examples.

    Ties go to the shorter prefix. The full rule is kept if no prefix covers more positives than
    negatives in the pruning set.
    """
    prefixes = [
        Rule(grown_rule.conditions[:length])
        for length in range(1, len(grown_rule.conditions) + 1)
    ]
    target = F.col("_target")

    def build_metrics(rule: Rule) -> Column:
        pruning_match = rule.column() & F.col("_pruning")
        return F.struct(
            (
                F.count_if(pruning_match & target) - F.count_if(pruning_match & ~target)
            ).alias("worth"),
            F.count_if(rule.column() & target).alias("hits"),
            F.count_if(rule.column()).alias("rows"),
        )

    scored = list(
        zip(prefixes, examples.agg(F.array(*map(build_metrics, prefixes))).first()[0])
    )
    best = max(scored, key=lambda candidate: candidate[1].worth)
    rule, metrics = best if best[1].worth > 0 else scored[-1]
    return rule, (metrics.hits + 1) / (metrics.rows + 2)
