"""Recommending the products that customers with similar purchases have bought.

Alternating least squares for implicit feedback gives each customer and product a vector, from every
purchase and at a cost that is linear in their number. See Hu, Koren and Volinsky, "Collaborative
filtering for implicit feedback datasets" (2008).

A score is at most the two vectors' lengths multiplied. So the longest product vectors are scored
first, and the others only for customers in whose best they could still be. The search is exact; see
Teflioudi et al., "LEMP: fast retrieval of large entries in a matrix product" (2015).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnull,
    lit,
    max_by,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
)

from tillhouse.functions.lines import is_known
from tillhouse.models.holdout import days_before_latest
from tillhouse.operators.joins import LookupTable, lookup_join
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.reports.customers import filter_purchases
from tillhouse.sources.scratch import materialize, materialize_with_metrics

_ALS_PARAMS = {"rank": 32, "maxIter": 6, "alpha": 10.0, "regParam": 3.0, "seed": 0}

# Learning sends each vector to every block that uses it, so beyond a few blocks they grow instead.
_PURCHASES_PER_TASK = 500_000
_BLOCK_COUNT_SOFT_LIMIT = 12
_MAX_PURCHASES_PER_TASK = 8_000_000

# Customers and products are scored in tiles of this many of each; it has no effect on the result.
_TILE = 4096

# The first tile also holds so many of the smallest products, which win if all scores are equal.
_TIE_BREAK_CANDIDATES = 64
_SCORE_DECIMALS = 9


def recommend_products(
    lines: DataFrame, k: int = 10, holdout_days: int = 90
) -> DataFrame:
    """Each customer's k best new products, learned without the last `holdout_days`.

    `hit` says whether the customer went on to buy the product in those days. For recommendations
    to act on, hold out 0 days.
    """
    bought = filter_purchases(lines).filter(is_known("stockcode"))
    held_out = days_before_latest(bought) < holdout_days
    later = bought.filter(held_out).select(
        "customer_id", "stockcode", lit(True).alias("hit")
    )
    return (
        recommend(bought.filter(~held_out), k)
        .join(later.distinct(), ["customer_id", "stockcode"], "left")
        .select(
            "customer_id", "position", "stockcode", col("hit").isNotNull().alias("hit")
        )
    )


def recommend(bought: DataFrame, k: int) -> DataFrame:
    """For each customer the k highest scoring products not bought yet; ties go to the smaller."""
    pairs, measured = materialize_with_metrics(
        bought.select("customer_id", "stockcode").distinct(), count=count("*")
    )
    if not measured["count"]:
        return pairs.select("customer_id", lit(1).alias("position"), "stockcode")
    customers, products = (
        LookupTable.of(add_row_numbers(pairs.select(name).distinct(), [name], number))
        for name, number in (("customer_id", "user"), ("stockcode", "item"))
    )
    numbered = lookup_join(
        lookup_join(pairs, customers, ["customer_id"]), products, ["stockcode"]
    )
    owned = materialize(numbered.select("user", "item", lit(1.0).alias("rating")))
    # A checkpoint frees the shuffle files of the steps before it.
    learner = ALS(implicitPrefs=True, checkpointInterval=2, **_ALS_PARAMS)
    model = learner.setNumBlocks(_block_count(measured["count"])).fit(owned)

    best = materialize(
        top_k_unseen_items(model.userFactors, model.itemFactors, owned, k)
    )
    named = lookup_join(lookup_join(best, customers, ["user"]), products, ["item"])
    return named.select("customer_id", "position", "stockcode")


def top_k_unseen_items(
    users: DataFrame, items: DataFrame, owned: DataFrame, k: int
) -> DataFrame:
    """Each `user`'s k `item`s with the highest `score` that are not `owned`, by `position`.

    Users and items have an `id`, counted from 1, and their vector as `features`.
    """
    users, items = (
        materialize(rows.withColumn("length", _vector_norm()))
        for rows in (users, items)
    )
    ranked = add_row_numbers(
        items, [col("id") > _TIE_BREAK_CANDIDATES, -col("length"), "id"], "rank"
    )
    items = materialize(
        ranked.withColumn("column", ((col("rank") - 1) / _TILE).cast("int"))
    )
    placed = lookup_join(
        owned, items.select(col("id").alias("item"), "column"), ["item"]
    )
    by_column = placed.groupBy(col("user").alias("id"), "column")
    excluded = materialize(by_column.agg(collect_list("item").alias("owned")))

    first = materialize(
        _best_per_tile(users.withColumn("column", lit(0)), items, excluded, k)
    )
    others = _best_per_tile(
        _find_candidate_columns(users, items, first, k), items, excluded, k
    )
    return top_k_per_group(first.union(others), ["user"], [desc("score"), "item"], k)


def _block_count(purchase_count: int) -> int:
    few = min(math.ceil(purchase_count / _PURCHASES_PER_TASK), _BLOCK_COUNT_SOFT_LIMIT)
    return max(few, math.ceil(purchase_count / _MAX_PURCHASES_PER_TASK))


def _vector_norm() -> Column:
    vector = col("features").cast("array<double>")
    return sqrt(aggregate(vector, lit(0.0), lambda total, value: total + value * value))


def _find_candidate_columns(
    users: DataFrame, items: DataFrame, first: DataFrame, k: int
) -> DataFrame:
    """The users with each further `column` that could beat one of their k best of the `first`."""
    last = max_by(struct("score", "item"), struct(-col("score"), "item")).alias("last")
    found = first.groupBy(col("user").alias("id")).agg(last, count("*").alias("count"))
    further = items.filter(col("column") > 0).groupBy("column")
    columns = further.agg(
        F.max("length").alias("longest"), F.min("id").alias("smallest")
    )
    # A smaller item need only round to the same score. The margins are a little over generous.
    margin = (
        when(col("smallest") < col("last.item"), -0.6).otherwise(0.4)
        / 10**_SCORE_DECIMALS
    )
    in_reach = col("length") * col("longest") >= col("last.score") + margin
    return (
        users.join(found.filter(col("count") == k), "id", "left")
        .join(broadcast(columns), isnull("last") | in_reach)
        .select("id", "features", "column")
    )


def _best_per_tile(
    visits: DataFrame, items: DataFrame, excluded: DataFrame, k: int
) -> DataFrame:
    """For each `user` and each column of products that it `visits`, the k best new `item`s."""
    heights = visits.groupBy("column").agg(
        ceil(count("*") / _TILE).cast("int").alias("rows")
    )
    heights = broadcast(materialize(heights))
    tile = ["row", "column"]
    own_row = pmod(F.hash("id"), col("rows")).alias("row")
    every_row = explode(sequence(lit(0), col("rows") - 1)).alias("row")
    users = visits.join(heights, "column").join(excluded, ["id", "column"], "left")
    users = users.select(own_row, "column", "id", "features", "owned")
    items = items.join(heights, "column").select(every_row, "column", "id", "features")

    # Nested, so that it travels with the tasks and executors need not have this package.
    def best(users: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by("id")
        ids = items["id"].to_numpy()
        vectors = np.stack(items["features"].to_numpy()).astype(float)
        found = [(ids[:0], ids[:0], np.zeros(0))]
        given = (users[name].to_numpy() for name in ("id", "features", "owned"))
        for user, vector, bought in zip(*given):
            scores = (vectors @ vector).round(_SCORE_DECIMALS)
            scores[np.searchsorted(ids, [] if bought is None else bought)] = -np.inf
            lowest = np.partition(scores, -k)[-k] if len(ids) > k else -np.inf
            top = np.flatnonzero((scores >= lowest) & (scores > -np.inf))
            top = top[np.argsort(-scores[top], kind="stable")[:k]]
            found.append((np.full(len(top), user), ids[top], scores[top]))
        return pa.table(
            list(map(np.concatenate, zip(*found))), ["user", "item", "score"]
        )

    tiles = users.groupBy(tile).cogroup(items.toDF(*items.columns).groupBy(tile))
    return tiles.applyInArrow(best, "user int, item int, score double")
