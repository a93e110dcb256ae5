"""Dealing rows to shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring.  A row hashes to a point and belongs to the next
virtual node clockwise.  Rows that overflow a full shard go on clockwise to the next one
with room, so loads are bounded and most rows stay when the number of shards changes.

Only the number of rows at each of 4,096 ring points reaches the session; which stretch of
each point's rows goes to which shard follows from these counts.  The rows themselves are
ranked within their ring point, which spreads them evenly whatever their keys are.
"""

from __future__ import annotations

import json
from collections import deque
from hashlib import md5

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

POINTS = 4096


def ring(shards: int, virtual_nodes: int) -> list[int]:
    """The shard that owns each point of the ring."""
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for k in range(virtual_nodes):
            nodes.setdefault(int(md5(f"{shard}/{k}".encode()).hexdigest(), 16) % POINTS, shard)
    owner, found = nodes[min(nodes)], [0] * POINTS
    for point in reversed(range(POINTS)):
        owner = nodes.get(point, owner)
        found[point] = owner
    return found


def stretches(counts: dict[int, int], owners: list[int], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Place all rows: (point, first rank, end rank, shard, slot of the first).

    Each point first fills its own shard.  What is left travels clockwise, twice around at
    most, and stops wherever there is room.
    """
    room, used = list(room), [0] * len(room)
    placed, travelling = [], deque()

    def place(point: int, first: int, end: int, shard: int) -> int:
        n = min(end - first, room[shard])
        if n:
            placed.append((point, first, first + n, shard, used[shard]))
            used[shard] += n
            room[shard] -= n
        return first + n

    left = {p: place(p, 0, counts.get(p, 0), owners[p]) for p in range(POINTS)}
    for turn in range(2):
        for point in range(POINTS):
            if turn == 0 and left[point] < counts.get(point, 0):
                travelling.append((point, left[point], counts[point]))
            while travelling and room[owners[point]]:
                start, first, end = travelling.popleft()
                first = place(start, first, end, owners[point])
                if first < end:
                    travelling.appendleft((start, first, end))
    return placed


def assign_shards(docs: DataFrame, shards: int = 40, slack: float = 0.0, virtual_nodes: int = 40) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot.

    No shard gets more than (1 + ``slack``) times its fair share; with no slack, row counts
    differ by one at most.  More slack moves fewer rows when shards are added.  ``size`` is
    the UTF-8 length of the text plus 16, slots of a shard count from 0 without gaps, and a
    null text counts as empty.  Rows hash by doc_id, those without one by their text.
    ``shards`` must stay well below the 4,096 points of the ring.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = rows.withColumn("hash", F.xxhash64(F.coalesce("doc_id", "text_crc32"))).withColumn("point", F.pmod("hash", F.lit(POINTS)))

    counts = {r["point"]: r["count"] for r in rows.groupBy("point").count().collect()}
    total = sum(counts.values())
    room = ([total // shards + (s < total % shards) for s in range(shards)] if slack == 0
            else [int(total * (1 + slack) / shards) + 1] * shards)
    owners = ring(shards, virtual_nodes)
    if missing := set(range(shards)) - set(owners):
        raise ValueError(f"shards {sorted(missing)} own no point of the ring; use more virtual nodes or fewer shards")

    plan = [dict(zip(("point", "first", "end", "shard", "slot"), s)) for s in stretches(counts, owners, room)]
    table = docs.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(plan)), "array<struct<point:long,first:long,end:long,shard:int,slot:long>>")))
    ranked = rows.withColumn("rank", F.row_number().over(
        W.partitionBy("point").orderBy("hash", "doc_id", "text_crc32", "size")).cast("long") - 1)
    # The plan has about one row per ring point, so it is small whatever the table's size.
    return (ranked.join(F.broadcast(table), "point").where("rank >= first and rank < end")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot")))
