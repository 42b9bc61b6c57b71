"""Resharding with the fewest moved bytes, by minimum-cost flow.

The table's present files are the old shards. Each stays where it lies as part of
one new shard; a new shard is the old files it keeps, less what they give away,
and a folder of rows moved to it. Runs of rows inside a file are blocks, whose
sizes one pass gathers. A flow from old shards to new ones, free where bytes stay
and at a price where they move, fixes how much each file gives away. Only blocks
that move are shuffled and written.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from pawtrail.sources.catalog import fresh_location, written

ROW_OVERHEAD = 16
# Blocks in all: their summaries are what the driver solves for.
BLOCKS = 16_384
PIECE_BYTES = 256 << 20

PLACES = StructType([StructField("_file", StringType()), StructField("_block", LongType()),
                     StructField("shard", IntegerType()), StructField("_from", LongType()),
                     StructField("_task", IntegerType())])


def row_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text (none for null) and what a row takes besides."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD


def cheapest_flow(edges: list[tuple[int, int, int, int]], source: int, sink: int) -> list[int]:
    """Flow on each edge ``(from, to, capacity, cost)`` of a cheapest maximum flow.

    All shortest paths of one length are filled in one search, so there are about
    as many searches as different path costs, however many edges there are.
    """
    head, room, price, out = [], [], [], defaultdict(list)
    for a, b, capacity, cost in edges:
        for x, y, r, c in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out[x].append(len(head))
            head.append(y)
            room.append(r)
            price.append(c)
    while True:
        best, queue, waiting = {source: 0}, deque([source]), {source}
        while queue:
            x = queue.popleft()
            waiting.discard(x)
            for e in out[x]:
                y = head[e]
                if room[e] and best[x] + price[e] < best.get(y, math.inf):
                    best[y] = best[x] + price[e]
                    if y not in waiting:
                        waiting.add(y)
                        queue.append(y)
        if sink not in best:
            return [edge[2] - room[2 * k] for k, edge in enumerate(edges)]
        untried = {x: iter(out[x]) for x in best}
        ahead: dict[int, int | None] = {x: next(untried[x], None) for x in best}
        path, at, entered = [], source, {source}
        while at != source or ahead[source] is not None:
            if at == sink:
                pushed = min(room[e] for e in path)
                for e in path:
                    room[e] -= pushed
                    room[e ^ 1] += pushed
                entered -= {head[e] for e in path}
                path, at = [], source
                continue
            e = ahead[at]
            if e is None:  # nothing more leads on from here
                at = head[path.pop() ^ 1]
                ahead[at] = next(untried[at], None)
            elif room[e] and head[e] not in entered and best[at] + price[e] == best[head[e]]:
                path.append(e)
                at = head[e]
                entered.add(at)
            else:
                ahead[at] = next(untried[at], None)


def plan_transfers(sizes: list[int], capacities: list[int]) -> tuple[list[int], list[int]]:
    """For each old shard, the new shard that keeps it, and the bytes that stay there.

    The largest old shards choose first, each the new shard with most room left.
    Bytes that stay cost nothing and bytes that move cost 1 each; those pass
    through one common node, as it makes no difference which new shard they reach.
    """
    room = [(-c, k) for k, c in enumerate(capacities)]
    heapq.heapify(room)
    home = [0] * len(sizes)
    for old in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        left, home[old] = room[0]
        heapq.heapreplace(room, (left + sizes[old], home[old]))
    source, sink, moved, first = -1, -2, -3, len(sizes)
    edges = [(k, first + home[k], size, 0) for k, size in enumerate(sizes)]
    edges += [(source, k, size, 0) for k, size in enumerate(sizes)]
    edges += [(k, moved, size, 1) for k, size in enumerate(sizes)]
    edges += [(moved, first + k, sum(sizes), 0) for k in range(len(capacities))]
    edges += [(first + k, sink, c, 0) for k, c in enumerate(capacities)]
    return home, cheapest_flow(edges, source, sink)[:len(sizes)]


def place_blocks(blocks: list[tuple[str, int, int]], shards: int) -> tuple[list[int], list[bool]]:
    """For each block ``(file, number, bytes)`` its shard, and whether it moves there:
    near equal sizes, few bytes moved."""
    own: dict[str, list[int]] = defaultdict(list)
    for k, b in enumerate(blocks):
        own[b[0]].append(k)
    total = sum(b[2] for b in blocks)
    capacities = [total * (k + 1) // shards - total * k // shards for k in range(shards)]
    home, kept = plan_transfers([sum(blocks[k][2] for k in ks) for ks in own.values()], capacities)
    place, moves, filled = [0] * len(blocks), [True] * len(blocks), [0] * shards
    for ks, new, stay in zip(own.values(), home, kept):
        # Large blocks stay first if they fit; the small ones left over are easy to place.
        for k in sorted(ks, key=lambda k: (-blocks[k][2], k)):
            if blocks[k][2] <= stay:
                place[k], moves[k], stay = new, False, stay - blocks[k][2]
                filled[new] += blocks[k][2]
    room = [(filled[s] - capacities[s], s) for s in range(shards)]
    heapq.heapify(room)
    for k in sorted((k for k, m in enumerate(moves) if m), key=lambda k: (-blocks[k][2], k)):
        used, place[k] = room[0]
        heapq.heapreplace(room, (used + blocks[k][2], place[k]))
    return place, moves


def reshard(spark: SparkSession, table: str, shards: int, text: str = "text") -> DataFrame:
    """The rows of the Parquet folder or file ``table`` with ``shard`` and ``slot``.

    ``shard`` runs from 0 to ``shards - 1`` and the shards hold nearly equal
    bytes (``row_size``), up to a block; ``slot`` numbers the rows of each from
    0 without gaps. Rows that stay are read from the old files, which must
    remain; rows that move are written to a new folder below the checkpoint
    folder, one subfolder for each shard. Null texts count by their row alone.
    Repeated rows have places of their own. With fewer rows than shards, some
    shards are empty. ``shard`` and ``slot`` replace columns of these names.
    """
    rows = spark.read.parquet(table)
    rows = rows.drop("shard", "slot").select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    run = max(1, math.ceil(rows.count() / BLOCKS))
    rows = rows.withColumn("_block", F.floor(F.col("_row") / run).cast("long"))
    found = [tuple(r) for r in rows.groupBy("_file", "_block").agg(F.sum(row_size(text)), F.count("*"))
             .orderBy("_file", "_block").collect()]
    place, moves = place_blocks([b[:3] for b in found], shards)
    # Each task writes one piece of one shard.
    places, filled, task, written_bytes = [], [0] * shards, -1, 0
    for k in sorted(range(len(found)), key=lambda k: (moves[k], place[k], k)):
        file, block, size, count = found[k]
        if moves[k]:
            if task < 0 or place[k] != places[-1][2] or written_bytes + size > PIECE_BYTES:
                task, written_bytes = task + 1, 0
            written_bytes += size
        places.append((file, block, place[k], filled[place[k]], task if moves[k] else None))
        filled[place[k]] += count
    # Written, so that the planner knows its size and broadcasts it only if it is small.
    plan = written(spark.createDataFrame(places, PLACES).coalesce(1), "places")
    placed = (rows.join(plan, ["_file", "_block"])
              .withColumn("slot", F.col("_from") + F.col("_row") - F.col("_block") * run)
              .drop("_file", "_block", "_row", "_from"))
    stays = placed.where("_task IS NULL").drop("_task")
    if task < 0:
        return stays
    target = fresh_location(spark, "shards")
    (placed.where("_task IS NOT NULL").repartitionById(task + 1, "_task").drop("_task")
     .write.partitionBy("shard").parquet(target))
    return stays.unionByName(spark.read.schema(stays.schema).parquet(target))
