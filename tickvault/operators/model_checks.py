"""Rules that the staged models keep, and the rows that break them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RULES = {"stg_tickers": ["not_null", "unique"], "stg_info": ["unique"],
         "stg_operacoes": ["not_null", "accepted_values", "has_price", "has_profile"]}


def _broken(rules: dict[str, Column]) -> Column:
    """The names of the rules whose condition holds for a row."""
    return F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in rules.items()]))


def rows_breaking_rules(stg_tickers: DataFrame, stg_operacoes: DataFrame, stg_info: DataFrame) -> DataFrame:
    """``model``, ``rule`` and ``row`` (as JSON) for every row and each rule that it breaks.

    Bars and trades of one symbol and day meet in one shuffle, which shows
    repeated bars and trades without a bar together, so both models are read
    once however many rules they have.  Rows without a key can't match any and
    are spread by their content.
    """
    both = (stg_tickers.select("data", "simbolo", F.struct(*stg_tickers.columns).alias("bar"))
            .unionByName(stg_operacoes.select("data", "simbolo", F.struct(*stg_operacoes.columns).alias("trade")),
                         allowMissingColumns=True))
    keyed = F.col("data").isNotNull() & F.col("simbolo").isNotNull()
    spread = F.when(~keyed, F.xxhash64("bar", "trade"))
    both = both.withColumn("n_bars", F.count("bar").over(Window.partitionBy("data", "simbolo", spread)))
    profiles = stg_info.select("simbolo").where("simbolo IS NOT NULL").distinct().withColumn("has_profile", F.lit(True))
    side = F.col("trade.tipo_movimento")
    trades = both.where("trade IS NOT NULL").join(profiles, "simbolo", "left").select(
        F.lit("stg_operacoes").alias("model"), F.to_json("trade", {"ignoreNullFields": "false"}).alias("row"), _broken({
            "not_null": ~keyed, "accepted_values": side.isNull() | ~side.isin("buy", "sell"),
            "has_price": keyed & (F.col("n_bars") == 0),
            "has_profile": F.col("simbolo").isNotNull() & F.col("has_profile").isNull()}).alias("rules"))
    bars = both.where("bar IS NOT NULL").select(
        F.lit("stg_tickers").alias("model"), F.to_json("bar", {"ignoreNullFields": "false"}).alias("row"),
        _broken({"not_null": ~keyed, "unique": keyed & (F.col("n_bars") > 1)}).alias("rules"))
    copies = F.count(F.lit(1)).over(Window.partitionBy("simbolo"))
    infos = stg_info.where("simbolo IS NOT NULL").withColumn("copies", copies).select(
        F.lit("stg_info").alias("model"),
        F.to_json(F.struct(*stg_info.columns), {"ignoreNullFields": "false"}).alias("row"),
        _broken({"unique": F.col("copies") > 1}).alias("rules"))
    found = bars.unionByName(trades).unionByName(infos).where(F.size("rules") > 0)
    return found.select("model", F.explode("rules").alias("rule"), "row")
