"""Rule-book jobs: severities, limit breaches, clamping and violation rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shotwise.operators import rules as rl
from shotwise.sources import tables as tb


def rule_book(spark: SparkSession, base: str) -> list[rl.Rule]:
    return rl.load_rules(tb.read_table(spark, base, tb.FEATURE_RULES))


def rule_severity(spark: SparkSession, base: str) -> DataFrame:
    """How far each limited value breaks its limit, scaled to 0..1 by the plausible range."""
    return rl.rule_severity(tb.shots_once(spark, base), rule_book(spark, base))


def limit_deviation(spark: SparkSession, base: str) -> DataFrame:
    """Every limit a shot breaks, with the gap and the gap as a percent of the limit."""
    return rl.limit_deviation(tb.shots_once(spark, base), rule_book(spark, base))


def clamp_to_limits(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-limit readings moved to the nearest limit, with a change log per shot."""
    return rl.clamp_to_limits(tb.shots_once(spark, base), rule_book(spark, base))


def limit_violation_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per mold and limit: violations and the failure rate inside and outside the limit."""
    return rl.limit_violation_rates(tb.shots_once(spark, base), rule_book(spark, base))
