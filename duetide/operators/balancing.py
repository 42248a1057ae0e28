"""Balance load across a team's owners while reassigning few items.

Transfer quotas between donors and receivers are computed from totals alone. Each donor's items are
sorted by descending weight and split into bounded shards, and each shard fills its part of the
quotas independently. Unfilled quota is reallocated until no more items can move.
"""

import heapq
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    floor,
    isnull,
    last,
    lead,
    least,
    row_number,
    struct,
)

from duetide.operators.joins import lookup_join
from duetide.operators.ranking import add_row_number
from duetide.sources.scratch import materialize

_OWNER_KEY = ["team", "owner"]
_SHARD_KEY = [*_OWNER_KEY, "shard"]


def balance_loads(
    items: DataFrame, tolerance: float = 0.0, shard_size: int = 20_000
) -> DataFrame:
    """Return proposed reassignments as ``item`` and ``receiver`` columns.

    ``items`` has ``team``, ``owner`` (string), ``item`` (an id), a non-negative integer ``weight``,
    a ``movable`` flag and an ``effort``. Items move in descending weight order, with ties broken by
    lowest effort. Only owners more than ``tolerance`` above their fair share are donors. No donor
    falls below that share and no receiver exceeds it, so every move reduces the imbalance.
    """
    loads = materialize(_excess_loads(items), "loads")
    donors = loads.where(col("excess") > col("fair_share") * tolerance)
    pending_items = lookup_join(items.where("movable"), donors, _OWNER_KEY, "left_semi")
    move_batches = []
    while True:
        candidates = materialize(
            _find_candidate_items(pending_items, loads, shard_size), "offers"
        )
        moves = materialize(
            _fill_quotas(
                candidates,
                _allocate_quotas(_allocate_shard_surpluses(candidates), loads),
            ),
            "moves",
        )
        move_batches.append(moves)
        if candidates.where(col("shard") > 0).isEmpty() or moves.isEmpty():
            return reduce(DataFrame.union, move_batches)
        pending_items = candidates.join(moves, "item", "left_anti").select(
            *items.columns
        )
        loads = materialize(
            _update_loads(loads, candidates.join(moves, "item")), "loads"
        )


def _find_candidate_items(
    items: DataFrame, loads: DataFrame, shard_size: int
) -> DataFrame:
    """Select and shard the items that fit both their owner's excess and a receiver's capacity."""
    max_capacity = F.max(-col("excess")).over(Window.partitionBy("team")).alias("room")
    eligible = lookup_join(
        items, loads.select(*_OWNER_KEY, "excess", max_capacity), _OWNER_KEY, "inner"
    ).where(col("weight").between(1, least("excess", "room")))
    ranked = add_row_number(
        eligible, _OWNER_KEY, [desc("weight"), "effort", "item"], "place"
    )
    return ranked.withColumn("shard", floor((col("place") - 1) / shard_size))


def _update_loads(loads: DataFrame, moved_items: DataFrame) -> DataFrame:
    outgoing = moved_items.select(*_OWNER_KEY, -col("weight"))
    incoming = moved_items.select("team", "receiver", "weight")
    changes = loads.select(*_OWNER_KEY, "excess").union(outgoing).union(incoming)
    return changes.groupBy(*_OWNER_KEY).agg(F.sum("excess").alias("excess"))


def _fill_quotas(candidates: DataFrame, quotas: DataFrame) -> DataFrame:
    def assign_items(shard: pd.DataFrame, quotas: pd.DataFrame) -> pd.DataFrame:
        quota_heap = sorted(zip(-quotas["amount"], quotas["receiver"]))
        moves = []
        sorted_items = shard.sort_values(
            ["weight", "effort", "item"], ascending=[False, True, True]
        )
        for item, weight in zip(sorted_items["item"], sorted_items["weight"]):
            if quota_heap and weight <= -quota_heap[0][0]:
                negated_quota, receiver = quota_heap[0]
                heapq.heapreplace(quota_heap, (negated_quota + weight, receiver))
                moves.append((item, receiver))
        return pd.DataFrame(moves, columns=["item", "receiver"])

    shards = candidates.select(*_SHARD_KEY, "item", "weight", "effort").groupBy(
        *_SHARD_KEY
    )
    cogrouped = shards.cogroup(materialize(quotas, "quotas").groupBy(*_SHARD_KEY))
    return cogrouped.applyInPandas(assign_items, "item bigint, receiver string")


def _excess_loads(items: DataFrame) -> DataFrame:
    """Compute each owner's load above its fair share. Any remainder goes to the most loaded."""
    team_window = Window.partitionBy("team")
    num_owners = count("*").over(team_window)
    load_rank = row_number().over(team_window.orderBy(desc("load"), "owner"))
    fair_share = call_function(
        "div", F.sum("load").over(team_window) + num_owners - load_rank, num_owners
    )
    return (
        items.groupBy(*_OWNER_KEY)
        .agg(F.sum("weight").alias("load"))
        .withColumn("fair_share", fair_share)
        .withColumn("excess", col("load") - col("fair_share"))
    )


def _allocate_shard_surpluses(candidates: DataFrame) -> DataFrame:
    """Allocate each owner's excess to its heaviest shard first, carrying overflow to the next."""
    preceding_weight = F.sum("weight").over(
        Window.partitionBy(*_OWNER_KEY).orderBy("shard")
    ) - col("weight")
    amount = least(col("excess") - preceding_weight, col("weight"))
    shards = candidates.groupBy(*_SHARD_KEY, "excess").agg(
        F.sum("weight").alias("weight")
    )
    donor = struct("owner", "shard")
    return shards.select(
        "team", donor.alias("giver"), amount.cast("bigint").alias("amount")
    )


def _allocate_quotas(surpluses: DataFrame, loads: DataFrame) -> DataFrame:
    """Compute quotas as the overlaps of each team's cumulative surplus and capacity intervals."""
    capacities = loads.select(
        "team", col("owner").alias("receiver"), (-col("excess")).alias("amount")
    )
    side_window = Window.partitionBy("team", isnull("giver"))
    interval_end = F.sum("amount").over(
        side_window.orderBy(desc("amount"), "giver", "receiver")
    )
    descending_window = Window.partitionBy("team").orderBy(desc("end"))
    return (
        surpluses.unionByName(capacities, allowMissingColumns=True)
        .where(col("amount") > 0)
        .withColumn("end", interval_end)
        .select(
            "team",
            last("giver", ignorenulls=True).over(descending_window).alias("giver"),
            last("receiver", ignorenulls=True)
            .over(descending_window)
            .alias("receiver"),
            (col("end") - lead("end", default=0).over(descending_window)).alias(
                "amount"
            ),
        )
        .dropna()
        .select("team", "giver.*", "receiver", "amount")
    )
