"""Retail purchase jobs over the ``purchase_log``.

Every output is derived from *masked* purchases: the card number keeps
only its last four characters.  The fan-out job writes the masked
purchases and derives all other outputs from that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.retail import mask_card, purchase_amount, reward_points
from tidepool.operators import scan
from tidepool.operators.records import route
from tidepool.schemas import TRANSACTION, TRANSACTION_FIELDS
from tidepool.sources.logs import read_log, read_records
from tidepool.sources import sinks

TABLE = "purchase_log"
LARGE_PRICE = 1000.0
TRANSACTION_DDL = TRANSACTION
# Departments routed to their own outputs (the shop spells 'electic' so).
ROUTED_DEPARTMENTS = ["coffee", "electic"]


def purchases(spark: SparkSession, tables_dir: str, *columns: str,
              where: Column | None = None) -> DataFrame:
    """Distinct purchase records with the chosen columns (all fields by default)."""
    cols = list(columns) or ["log_offset", *TRANSACTION_FIELDS]
    return read_records(spark, tables_dir, TABLE, cols, where)


def masked(df: DataFrame) -> DataFrame:
    """Purchases with the card number masked; no other change."""
    return df.withColumn("creditCardNumber", mask_card(F.col("creditCardNumber")))


def retail_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The masked purchase stream that feeds every retail output."""
    return masked(purchases(spark, tables_dir))


def patterns(df: DataFrame) -> DataFrame:
    """Item, unit price, date and zip code of each purchase."""
    return df.select("log_offset", "itemPurchased", "price", "purchaseDate", "zipCode")


def retail_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase patterns (item, price, date, zip)."""
    return patterns(purchases(spark, tables_dir, "log_offset", "itemPurchased", "price",
                              "purchaseDate", "zipCode"))


def item_pairs(df: DataFrame, split: int = 500) -> DataFrame:
    """Items of ``df (customerId, purchaseDate, itemPurchased)`` that share baskets.

    A basket is what a customer buys on one day, each item once. Baskets of
    more than ``split`` items are cut into parts; each part meets the whole
    basket in a task of its own, and pairs are counted there before the shuffle.
    """
    basket = ["customerId", "day"]
    items = (df.select("customerId", F.to_date("purchaseDate").alias("day"), F.col("itemPurchased").alias("item"))
               .where(" and ".join(f"{c} is not null" for c in [*basket, "item"])).distinct())
    large = (items.groupBy(*basket).agg(F.ceil(F.count("*") / split).alias("parts")).where("parts > 1"))
    parted = items.join(large, basket, "left").fillna(1, ["parts"])
    first = parted.select(*basket, F.col("item").alias("item_a"), F.expr("pmod(xxhash64(item), parts)").alias("part"))
    second = parted.select(*basket, F.col("item").alias("item_b"),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
    pairs = (first.join(second, [*basket, "part"]).where("item_a < item_b")
             .groupBy("item_a", "item_b").agg(F.count("*").alias("baskets")))
    baskets = items.groupBy("item").agg(F.count("*").alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(baskets.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"baskets_{side}")),
                           f"item_{side}")
    return pairs.select("item_a", "item_b", "baskets", "baskets_a", "baskets_b")


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of items in the same baskets, with each item's own number of baskets (copies change no basket)."""
    return item_pairs(read_log(spark, tables_dir, TABLE, ["customerId", "purchaseDate", "itemPurchased"]))


def rewards(df: DataFrame) -> DataFrame:
    """Amount and whole reward points per purchase; ``rewardTotal`` stays 0."""
    amount = purchase_amount(F.col("price"), F.col("quantity"))
    return df.select("log_offset", "customerId", amount.alias("purchaseAmount"),
                     reward_points(amount).alias("rewardAmount"),
                     F.lit(0).cast("bigint").alias("rewardTotal"))


def retail_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reward points per purchase."""
    return rewards(purchases(spark, tables_dir, "log_offset", "customerId", "price",
                             "quantity"))


def reward_totals(df: DataFrame, span: int = scan.OFFSET_BUCKET,
                  distinct_on: list[str] | None = None) -> DataFrame:
    """Rewards with each customer's running points total in log order.

    The running total is a bucketed scan by (customer, offset range): the
    hot customer is spread over many tasks.  ``distinct_on`` drops copies
    inside the same shuffle.
    """
    base = rewards(df.where(F.col("customerId").isNotNull())).drop("rewardTotal")
    totals = scan.running_sum(base, ["customerId"], ["log_offset"], F.col("rewardAmount"),
                              "rewardTotal", scan.offset_bucket(F.col("log_offset"), span),
                              distinct_on=distinct_on)
    return totals.select("log_offset", "customerId", "purchaseAmount", "rewardAmount",
                         F.col("rewardTotal").cast("bigint"))


def retail_reward_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewards with running per-customer totals (the stateful retail job)."""
    from tidepool.sources.logs import read_log
    raw = read_log(spark, tables_dir, TABLE, ["log_offset", "customerId", "price", "quantity"],
                   where=F.col("customerId").isNotNull())
    return reward_totals(raw, distinct_on=["log_offset"])


def large_purchases(df: DataFrame, threshold: float = LARGE_PRICE) -> DataFrame:
    """Masked purchases with unit price above ``threshold``, keyed by customer and date."""
    return (masked(df.where(F.col("price") > threshold))
            .select("log_offset", F.col("purchaseDate").alias("transactionDate"),
                    *TRANSACTION_FIELDS))


def retail_large_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases with a unit price above 1000."""
    return large_purchases(purchases(spark, tables_dir,
                                     where=F.col("price") > LARGE_PRICE))


def department_routes(df: DataFrame) -> DataFrame:
    """Masked coffee and electic purchases tagged with their route; the rest drop."""
    tagged = route(df, [(d, F.col("department") == d) for d in ROUTED_DEPARTMENTS],
                   column="route")
    return masked(tagged).select("log_offset", "route", *TRANSACTION_FIELDS)


def retail_department_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coffee and electic purchases routed to their own outputs."""
    return department_routes(purchases(spark, tables_dir,
                                       where=F.col("department").isin(*ROUTED_DEPARTMENTS)))


def reward_balances(df: DataFrame) -> DataFrame:
    """Per customer: purchases, total reward points and latest purchase date."""
    pts = reward_points(purchase_amount(F.col("price"), F.col("quantity")))
    return (df.where(F.col("customerId").isNotNull())
              .groupBy("customerId")
              .agg(F.count(F.lit(1)).alias("purchases"),
                   F.sum(pts).cast("bigint").alias("reward_points"),
                   F.max("purchaseDate").alias("last_purchase")))


def customer_reward_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase count and accumulated points per customer."""
    return reward_balances(purchases(spark, tables_dir, "log_offset", "customerId", "price",
                                     "quantity", "purchaseDate",
                                     where=F.col("customerId").isNotNull()))


def sales_per_hour(df: DataFrame) -> DataFrame:
    """Purchases and amount per department per hour of purchase date."""
    amount = F.when(F.col("price").isNotNull() & F.col("quantity").isNotNull(),
                    F.col("price") * F.col("quantity").cast("double"))
    w = F.window("purchaseDate", "1 hour")
    return (df.groupBy("department", w.alias("w"))
              .agg(F.count(F.lit(1)).alias("purchases"),
                   F.coalesce(F.sum(amount), F.lit(0.0)).alias("amount"))
              .select("department", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "purchases", "amount"))


def department_sales_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly purchase amounts per department."""
    return sales_per_hour(purchases(
        spark, tables_dir, "log_offset", "department", "purchaseDate", "price", "quantity",
        where=F.col("department").isNotNull() & F.col("purchaseDate").isNotNull()))


def publish_all(spark: SparkSession, tables_dir: str, out_dir: str,
                span: int = scan.OFFSET_BUCKET) -> dict[str, str]:
    """Fan the masked purchase stream out to every retail output.

    The masked purchases are written first. Patterns, rewards, running
    reward totals, large purchases and the two department routes read that
    table, each only the columns it needs.  Each output is overwritten as a
    whole, so a retried run leaves no duplicates.  The unmasked card never
    reaches an output.
    """
    stream = masked(purchases(spark, tables_dir))
    paths = {"purchases": sinks.write_table(stream, f"{out_dir}/purchases")}
    stored = spark.read.schema(stream.schema).parquet(paths["purchases"])
    outputs = {
        "patterns": patterns(stored),
        "rewards": rewards(stored),
        "reward_totals": reward_totals(stored, span),
        "large_purchases": large_purchases(stored),
    }
    routes = department_routes(stored)
    for name in ROUTED_DEPARTMENTS:
        outputs[f"department_{name}"] = routes.where(F.col("route") == name)
    for name, df in outputs.items():
        paths[name] = sinks.write_table(df, f"{out_dir}/{name}")
    return paths


# Reference SQL (DuckDB) stating what the jobs above return.
_MASK_SQL = ("CASE WHEN length(creditCardNumber) >= 4 THEN 'XXXX-XXXX-XXXX-' || "
             "right(creditCardNumber, 4) END")
_POINTS_SQL = "CAST(trunc(coalesce(price, 0) * coalesce(quantity, 0)) AS BIGINT)"

MASKED_PURCHASES_SQL = f"""
SELECT log_offset, firstName, lastName, customerId, {_MASK_SQL} AS creditCardNumber,
       itemPurchased, department, quantity, price, purchaseDate, zipCode
FROM (SELECT DISTINCT * FROM purchase_log)
"""

PURCHASE_PATTERNS_SQL = """
SELECT DISTINCT log_offset, itemPurchased, price, purchaseDate, zipCode FROM purchase_log
"""

PURCHASE_REWARDS_SQL = f"""
SELECT log_offset, customerId, coalesce(price, 0) * coalesce(quantity, 0) AS purchaseAmount,
       {_POINTS_SQL} AS rewardAmount, CAST(0 AS BIGINT) AS rewardTotal
FROM (SELECT DISTINCT * FROM purchase_log)
"""

REWARD_RUNNING_TOTALS_SQL = f"""
SELECT log_offset, customerId, coalesce(price, 0) * coalesce(quantity, 0) AS purchaseAmount,
       {_POINTS_SQL} AS rewardAmount,
       CAST(sum({_POINTS_SQL}) OVER (PARTITION BY customerId ORDER BY log_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rewardTotal
FROM (SELECT DISTINCT * FROM purchase_log WHERE customerId IS NOT NULL)
"""

LARGE_PURCHASES_SQL = f"""
SELECT log_offset, purchaseDate AS transactionDate, firstName, lastName, customerId,
       {_MASK_SQL} AS creditCardNumber, itemPurchased, department, quantity, price,
       purchaseDate, zipCode
FROM (SELECT DISTINCT * FROM purchase_log) WHERE price > 1000
"""

DEPARTMENT_ROUTES_SQL = f"""
SELECT log_offset, department AS route, firstName, lastName, customerId,
       {_MASK_SQL} AS creditCardNumber, itemPurchased, department, quantity, price,
       purchaseDate, zipCode
FROM (SELECT DISTINCT * FROM purchase_log) WHERE department IN ('coffee', 'electic')
"""

REWARD_BALANCES_SQL = f"""
SELECT customerId, count(*) AS purchases, CAST(sum({_POINTS_SQL}) AS BIGINT) AS reward_points,
       max(purchaseDate) AS last_purchase
FROM (SELECT DISTINCT * FROM purchase_log) WHERE customerId IS NOT NULL GROUP BY customerId
"""

HOURLY_DEPARTMENT_SALES_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchase_log
           WHERE department IS NOT NULL AND purchaseDate IS NOT NULL),
b AS (SELECT *, (epoch_us(purchaseDate) // 3600000000) * 3600000000 AS ws FROM p)
SELECT department, make_timestamp(ws) AS window_start,
       make_timestamp(ws + 3600000000) AS window_end, count(*) AS purchases,
       coalesce(sum(price * quantity), 0) AS amount
FROM b GROUP BY department, ws
"""


# ISO-8601 text with milliseconds and a numeric UTC offset.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSxxx"


def as_json_records(df: DataFrame) -> DataFrame:
    """Purchases as JSON key and value texts; nulls written, times in ISO-8601."""
    options = {"ignoreNullFields": "false", "timestampFormat": JSON_TIME_FORMAT,
               "timeZone": "UTC"}
    key = F.to_json(F.struct(F.col("customerId"),
                             F.col("purchaseDate").alias("transactionDate")), options)
    value = F.to_json(F.struct(*[F.col(c) for c in TRANSACTION_FIELDS]), options)
    return df.select("log_offset", key.alias("key_json"), value.alias("value_json"))


def json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases published as JSON keys and values, written to an output table.

    Returns the written records read back.
    """
    from tidepool.session import run_folder
    path = sinks.write_table(as_json_records(purchases(spark, tables_dir)),
                             run_folder(spark, "json_export"))
    return spark.read.schema("log_offset bigint, key_json string, value_json string").parquet(path)

ITEM_PAIRS_SQL = """
with items as (
  select distinct customerId, cast(purchaseDate as date) as day, itemPurchased as item from purchase_log
  where customerId is not null and purchaseDate is not null and itemPurchased is not null),
totals as (select item, count(*) as n from items group by item)
select a.item as item_a, b.item as item_b, count(*) as baskets,
       any_value(x.n) as baskets_a, any_value(y.n) as baskets_b
from items a join items b on a.customerId = b.customerId and a.day = b.day and a.item < b.item
join totals x on x.item = a.item join totals y on y.item = b.item
group by a.item, b.item
"""
