"""Validation jobs: every row gets a verdict, then clean and quarantined rows
are published as separate tables with a count per verdict.

The checked rows are landed once below the job's folder; the clean table, the
quarantine table and the counts all read that landed copy, so the checks run
once however many outputs read them, and a retried output reads the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.operators import profiles, quality, staging
from tickvault.operators.model_checks import RULES, rows_breaking_rules
from tickvault.plans.loads import land
from tickvault.session import fresh_dir
from tickvault.sources.catalog import replace_table
from tickvault.sources.tables import Feeds


@dataclass
class Split:
    checked: DataFrame     # every row with its verdict
    clean: DataFrame       # the clean table, read by name
    quarantine: DataFrame  # the quarantine table, read by name
    counts: DataFrame      # rows per verdict


def split_by_verdict(spark: SparkSession, checked: DataFrame, bad: Column, verdict: Column,
                     root: str, clean_name: str, quarantine_name: str) -> Split:
    """Land ``checked``, then replace the clean and quarantine tables from it."""
    landed = land(spark, checked.withColumn("_bad", bad), root, "checked")
    cols = [c for c in landed.columns if c != "_bad"]
    tables = f"{root}/tables"
    clean = replace_table(spark, landed.where(~F.col("_bad")).select(*cols), clean_name, tables)
    held = replace_table(spark, landed.where(F.col("_bad")).select(*cols), quarantine_name, tables)
    counts = (landed.groupBy(verdict.alias("verdict"))
              .agg(F.count(F.lit(1)).alias("rows")))
    return Split(landed.select(*cols), clean, held, counts)


def validate_price_feed(spark: SparkSession, feed: DataFrame, root: str) -> Split:
    """Bars with the first rule they break; clean bars and quarantined bars apart."""
    checked = quality.quarantine_reason(feed)
    return split_by_verdict(spark, checked, F.col("reason").isNotNull(),
                            F.coalesce("reason", F.lit("clean")), root,
                            "price_feed_clean", "price_feed_quarantine")


def validate_profile_payloads(spark: SparkSession, feed: DataFrame, root: str) -> Split:
    """Payload verdicts; unparsable payloads are set aside with their raw text."""
    checked = profiles.validate_payloads(feed, keep=("fetched_at", "payload"))
    return split_by_verdict(spark, checked, F.col("status") == "unparsable", F.col("status"),
                            root, "profile_feed_usable", "profile_feed_quarantine")


def check_models(spark: SparkSession, stg_tickers: DataFrame, stg_operacoes: DataFrame, stg_info: DataFrame,
                 root: str, table: str = "warehouse_failures") -> DataFrame:
    """Failures per model and rule, 0 included; replaces ``table`` with the failing rows."""
    failing = replace_table(spark, rows_breaking_rules(stg_tickers, stg_operacoes, stg_info), table, f"{root}/tables")
    rules = spark.createDataFrame([(m, r) for m, rules in RULES.items() for r in rules], "model string, rule string")
    counts = failing.groupBy("model", "rule").agg(F.count(F.lit(1)).alias("failures"))
    return (rules.join(counts, ["model", "rule"], "left")
            .select("model", "rule", F.coalesce("failures", F.lit(0)).alias("failures")))


def warehouse_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check the staged feed, ledger and profile seed for the keys, sides and links that the mart relies on."""
    f = Feeds(spark, base_dir)
    return check_models(spark, staging.stage_prices(f.price_feed), staging.stage_trades(f.operacoes),
                        staging.stage_profiles(f.info), fresh_dir(spark, "warehouse-checks"))
