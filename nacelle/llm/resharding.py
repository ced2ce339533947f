"""Resharding a corpus with the fewest bytes moved.

Each old shard is cut into blocks by a hash of the document id. From the old
shards' sizes and the new shards' capacities, a minimum-cost flow says how many
bytes go from where to where; blocks are then chosen to carry that flow. Only
the block sizes, a bounded table, reach the driver. Shards that neither give
nor take a block keep their files; the others are written anew.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from nacelle.session import new_work_dir


def min_cost_flow(supplies: list[int], capacities: list[int], cost) -> dict[tuple[int, int], int]:
    """Amounts to send from each supply to each capacity, at the least total ``cost(i, j)`` per unit.

    Prices on both sides make every way cost its price difference or more;
    flow runs only where the two are equal. What no direct way of that kind
    takes goes along the cheapest path, which may turn earlier flow back, and
    prices follow. With one price for all moves, two steps do. The capacities
    must take all supplies.
    """
    left, room = np.array(supplies, np.int64), np.array(capacities, np.int64)
    if left.sum() > room.sum():
        raise ValueError("the capacities don't take all supplies")
    far = np.iinfo(np.int64).max // 4
    costs = np.array([[cost(i, j) for j in range(len(room))] for i in range(len(left))], np.int64).reshape(len(left), len(room))
    sent = np.zeros_like(costs)
    excess = costs - costs.min(axis=1, keepdims=True, initial=far)  # what a way costs beyond the difference of the prices
    while True:
        for i in np.flatnonzero(left):
            for j in np.flatnonzero((excess[i] == 0) & (room > 0)):
                amount = min(left[i], room[j])
                sent[i, j] += amount
                left[i] -= amount
                room[j] -= amount
                if not left[i]:
                    break
        if not left.any():
            return {(int(i), int(j)): int(sent[i, j]) for i, j in zip(*np.nonzero(sent))}
        # Cheapest paths from all supplies with something left; flow already sent can be turned back at no excess.
        to_supply, to_room = np.where(left > 0, 0, far), np.full(len(room), far)
        from_room, from_supply = np.full(len(left), -1), np.full(len(room), -1)
        changed = True
        while changed:
            paths = to_supply[:, None] + excess
            nearer = paths.min(axis=0) < to_room
            from_supply[nearer], to_room[nearer] = paths.argmin(axis=0)[nearer], paths.min(axis=0)[nearer]
            back = np.where(sent > 0, to_room, far)
            shorter = back.min(axis=1) < to_supply
            from_room[shorter], to_supply[shorter] = back.argmin(axis=1)[shorter], back.min(axis=1)[shorter]
            changed = shorter.any()
        end = int(np.where(room > 0, to_room, far).argmin())
        excess += np.minimum(to_supply, to_room[end])[:, None] - np.minimum(to_room, to_room[end])
        path, j = [], end
        while True:
            i = int(from_supply[j])
            path.append((i, j))
            if from_room[i] < 0:
                break
            j = int(from_room[i])
        turned = [(i, later) for (i, _), (_, later) in zip(path, path[1:])]
        amount = min([left[path[-1][0]], room[end], *(sent[step] for step in turned)])
        for step in path:
            sent[step] += amount
        for step in turned:
            sent[step] -= amount
        left[path[-1][0]] -= amount
        room[end] -= amount


def place_blocks(blocks: list[tuple[int, int, int]], capacities: list[int], cost=lambda i, j: int(i != j)) -> dict[tuple[int, int], int]:
    """New shard of each block ``(old shard, block, bytes)``, following the cheapest flow as closely as whole blocks can."""
    held, wanted = defaultdict(list), defaultdict(dict)
    for old, block, size in blocks:
        held[old].append((size, block))
    olds = sorted(held)
    for (i, j), amount in min_cost_flow([sum(size for size, _ in held[old]) for old in olds], capacities, lambda i, j: cost(olds[i], j)).items():
        wanted[i][j] = amount
    load, placed = [0] * len(capacities), {}
    for i, old in enumerate(olds):
        left = wanted[i] or {old % len(capacities): 0}
        for size, block in sorted(held[old], key=lambda b: (-b[0], b[1])):
            to = max(left, key=lambda j: (left[j], j == old, -j))
            left[to] -= size
            load[to] += size
            placed[old, block] = to
    # Whole blocks overshoot a little: the fullest shard gives the emptiest the block that evens them best.
    # One that has no such block, as it holds little but a very long text, stays as it is.
    inside = defaultdict(set)
    for old, block, size in blocks:
        inside[placed[old, block]].add((size, old, block))
    open_shards = set(range(len(capacities)))
    while len(open_shards) > 1:
        full = max(open_shards, key=lambda j: (load[j] - capacities[j], j))
        empty = min(open_shards, key=lambda j: (load[j] - capacities[j], j))
        gap = load[full] - capacities[full] - load[empty] + capacities[empty]
        size, old, block = min(inside[full], key=lambda b: (abs(gap - 2 * b[0]), b), default=(0, 0, 0))
        if not 0 < size < gap:
            open_shards.remove(full)
            continue
        inside[full].remove((size, old, block))
        inside[empty].add((size, old, block))
        load[full] -= size
        load[empty] += size
        placed[old, block] = empty
    return placed


def reshard(docs: DataFrame, n_shards: int, shard_col: str, id_col: str = "doc_id", text_col: str = "text",
            capacities: list[int] | None = None, blocks: int | None = None) -> DataFrame:
    """Documents in ``n_shards`` new shards of near equal bytes: ``id_col, text_col, shard, slot, moved``.

    ``shard_col`` is a document's old shard number; null counts as 0. Sizes
    are UTF-8 bytes of the text (null: none) plus one for each document.
    ``capacities`` weighs the new shards, equal if not given. ``slot`` numbers
    a shard's documents from 0 without gaps. ``blocks`` bounds how finely the
    old shards are cut in all, and with it what reaches the driver; by default
    64 for each new shard, 8,192 at least. Repeated
    rows stay repeated; an empty table gives an empty result.
    """
    blocks = blocks or max(8_192, 64 * n_shards)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.col(shard_col).cast("int"), F.lit(0)).alias("old"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1
    # Document ids spread evenly; the text keeps rows without an id apart.
    cell = F.pmod(F.xxhash64("id", F.when(F.col("id").isNull(), F.col("text"))), F.lit(blocks))
    totals = rows.groupBy("old").agg(F.sum(size).alias("bytes")).collect()
    whole = sum(r["bytes"] for r in totals)
    # A larger shard is cut into more blocks, so that all blocks are of about one size.
    cuts = {r["old"]: max(1, blocks * r["bytes"] // whole) for r in totals}
    per_old = docs.sparkSession.createDataFrame(list(cuts.items()), "old int, cuts bigint")
    cut = rows.join(F.broadcast(per_old), "old").withColumn("block", F.pmod(cell, F.col("cuts")).cast("int")).drop("cuts")
    sizes = cut.groupBy("old", "block").agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()
    weights = capacities or [1] * n_shards
    room = [-(-whole * w // sum(weights)) for w in weights]
    placed = place_blocks([(r["old"], r["block"], r["bytes"]) for r in sizes], room)
    plan, filled = [], [0] * n_shards
    for r in sorted(sizes, key=lambda r: (r["old"], r["block"])):
        shard = placed[r["old"], r["block"]]
        plan.append((r["old"], r["block"], shard, filled[shard]))
        filled[shard] += r["rows"]
    plan_table = docs.sparkSession.createDataFrame(plan, "old int, block int, shard int, first bigint")
    touched = sorted({s for old, _, shard, _ in plan if old != shard for s in (old, shard)})
    dealt = cut.join(F.broadcast(plan_table), ["old", "block"]).repartitionByRange("shard", "old", "block")
    within = Window.partitionBy("shard", "old", "block").orderBy("id", F.xxhash64("text"))
    numbered = dealt.select("id", "text", (F.col("first") + F.row_number().over(within) - 1).alias("slot"),
                            (F.col("old") != F.col("shard")).alias("moved"), "shard")
    path = new_work_dir(docs.sparkSession, "shards")
    numbered.filter(F.col("shard").isin(touched)).write.partitionBy("shard").parquet(path)
    files = docs.sparkSession.read.schema(numbered.schema).parquet(path)
    result = files if len(set(range(n_shards)) - set(touched)) == 0 else files.union(numbered.filter(~F.col("shard").isin(touched)))
    return result.select(F.col("id").alias(id_col), F.col("text").alias(text_col), "shard", "slot", "moved")
