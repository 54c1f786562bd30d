"""Shards of even size that keep linked documents together, by balanced label propagation.

Documents are linked when their texts are equal.  Groups that would fill a
good part of a shard are few and get their places first; the members of all
others are dealt to the shards in turn.  In each round every cut group picks
one of its shards, more likely one with many of its members, and the others
ask to move there.  As many are admitted as there is room for or as leave in
exchange, also around circles of shards, so no shard ever exceeds its capacity.
What is still cut then moves whole to shards with room.  Documents without
links fill all shards to exactly even counts.

The state is one row per group and shard with a count, so a text copied into a
large part of all documents weighs no more than any other.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurwise.sources.store import shared_dir

SPREAD = 256  # windows that the members of a large group are ranked in
LARGE = 1000
PARTS = 32  # groups of more than this part (1/n) of a shard are placed first; there are at most n per shard
AT_ONCE = 10_000  # cut groups that the driver finds room for at a time
PROGRESS = 0.95  # rounds go on while the members apart from their group become fewer than this part
STATE = "link string, shard int, n long"


def _place(rows: DataFrame, key: str, large: Column, order: str) -> DataFrame:
    """Adds ``place``: gapless positions from 0 within each key, none of which is ranked in one window if large."""
    dealt = rows.withColumn("deal", F.when(large, F.pmod(F.xxhash64(order), F.lit(SPREAD))).otherwise(F.lit(0).cast("long")))
    total = Window.partitionBy("k").orderBy("d")
    before = (
        dealt.where(large).groupBy(F.col(key).alias("k"), F.col("deal").alias("d")).agg(F.count("*").alias("n"))
        .select("k", "d", (F.sum("n").over(total) - F.col("n")).alias("before"))
    )
    ranked = dealt.withColumn("row", F.row_number().over(Window.partitionBy(key, "deal").orderBy(order)) - 1)
    joined = ranked.join(before, (F.col(key) == F.col("k")) & (F.col("deal") == F.col("d")), "left")
    return joined.withColumn("place", F.coalesce("before", F.lit(0)) + F.col("row")).drop("k", "d", "before", "row", "deal")


def _place_large(groups: list[tuple[str, int]], room: list[int]) -> list[tuple[str, int, int]]:
    """``link, shard, n`` of large groups, each in as few shards as have room; ``room`` shrinks."""
    out = []
    for link, n in sorted(groups, key=lambda g: (-g[1], g[0])):
        while n:
            shard = min((s for s, r in enumerate(room) if r >= n), key=room.__getitem__, default=None)
            if shard is None:
                shard = max(range(len(room)), key=room.__getitem__)
            m = min(n, room[shard])
            out.append((link, shard, m))
            room[shard] -= m
            n -= m
    return out


def _deal_in_turn(groups: DataFrame, room: list[int]) -> DataFrame:
    """``link, shard, n``: the members of all groups, one after the other, to one shard after the other.

    Shards with more room than others come first, until all have the same.
    """
    part = groups.withColumn("deal", F.pmod(F.xxhash64("link"), F.lit(SPREAD)))
    before = part.groupBy("deal").agg(F.sum("n").alias("s"))  # a row per window
    before = before.select("deal", (F.sum("s").over(Window.orderBy("deal")) - F.col("s")).alias("before"))
    within = F.sum("n").over(Window.partitionBy("deal").orderBy("link").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    first = part.withColumn("within", within).join(F.broadcast(before), "deal").withColumn("first", F.col("before") + F.col("within"))
    each = first.select("link", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("at"))
    order = sorted(range(len(room)), key=lambda s: (-room[s], s))
    end, turns = 0, []
    for k, s in enumerate(order, 1):  # the k shards with most room, down to the room of the next one
        start, end = end, end + k * (room[s] - (room[order[k]] if k < len(order) else 0))
        if end > start:
            turns.append(F.struct(*(F.lit(v).cast("long").alias(c) for c, v in (("start", start), ("end", end), ("k", k)))))
    if not turns:
        return each.selectExpr("link", "0 as shard", "at as n")  # no room, so no members either
    turn = F.filter(F.array(*turns), lambda t: t["end"] > F.col("at"))[0]
    dealt = each.withColumn("turn", turn).withColumn("i", ((F.col("at") - F.col("turn.start")) % F.col("turn.k")).cast("int"))
    shard = F.element_at(F.array(*map(F.lit, order)), F.col("i") + 1)
    return dealt.select("link", shard.alias("shard")).groupBy("link", "shard").agg(F.count("*").alias("n"))


def _quotas(flows: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], int]:
    """How many may move from shard to shard: as many come to each as leave it or find room.

    Moves are admitted in circles of shards, and in chains that end in free room.
    """
    left: list[dict[int, int]] = [{} for _ in room]
    quota, room = {}, list(room)
    for (a, b), n in sorted(flows.items(), key=lambda f: (f[1], f[0])):
        quota[a, b] = min(n, flows.get((b, a), 0))
        left[a][b] = n - quota[a, b]

    def admit(path: list[int], most: int) -> int:
        steps = list(zip(path, path[1:]))
        n = min(most, *(left[a][b] for a, b in steps))
        for a, b in steps:
            quota[a, b] += n
            left[a][b] -= n
        return n

    more = True
    while more:  # a chain leaves room where it began, for others to end in
        more, ways = False, [[b for b, n in out.items() if n] for out in left]
        for start in range(len(room)):
            path = [start]
            while path:
                at = path[-1]
                if len(path) > 1 and room[at] > 0:
                    n = admit(path, room[at])
                    room[at] -= n
                    room[start] += n
                    path, more = [start], True
                    continue
                while ways[at] and not left[at][ways[at][-1]]:
                    ways[at].pop()
                if not ways[at]:  # leads nowhere
                    path.pop()
                    if path:
                        ways[path[-1]].pop()
                elif (to := ways[at][-1]) in path:
                    first = path.index(to)
                    admit([*path[first:], to], sum(flows.values()))
                    path, more = path[: first + 1], True
                else:
                    path.append(to)
    return {move: n for move, n in quota.items() if n}


def _changed(state: DataFrame, change: DataFrame) -> DataFrame:
    both = state.select("link", "shard", "n").unionByName(change)
    return both.groupBy("link", "shard").agg(F.sum("n").alias("n")).where("n > 0").checkpoint()


def _room(state: DataFrame, capacity: list[int]) -> list[int]:
    load = dict(state.groupBy("shard").agg(F.sum("n")).collect())
    return [c - load.get(s, 0) for s, c in enumerate(capacity)]


def _apart(state: DataFrame) -> DataFrame:
    """Groups that are cut, with the number of members outside their best shard."""
    parts = F.collect_list(F.struct("shard", "n")).alias("parts")  # one per shard at most
    return state.groupBy("link").agg((F.sum("n") - F.max("n")).alias("apart"), parts).where("apart > 0")


def propagate(members: DataFrame, capacity: list[int], patience: int = 4) -> DataFrame:
    """Groups gathered in as few shards as capacity allows: ``link, shard, n`` in and out.

    ``capacity`` has an entry per shard.  Ends when no move is admitted, or
    when ``patience`` rounds on end bring hardly more members together.  Only
    sums per pair of shards come to the driver.
    """
    spark, state = members.sparkSession, members.checkpoint()
    least, idle = None, 0
    for number in count():
        apart = _apart(state).agg(F.sum("apart")).first()[0] or 0
        if least is None or apart < PROGRESS * least:
            least, idle = apart, 0
        else:
            idle += 1
        if not apart or idle == patience:
            break
        chance = (F.pmod(F.xxhash64("link", "shard", F.lit(number)), F.lit(1 << 30)) + 1) / float((1 << 30) + 1)
        pick = F.max_by("shard", F.struct(F.log(chance) / F.col("n"), "shard")).alias("to")  # as likely as it has members
        wishes = state.join(state.groupBy("link").agg(pick), "link").where("shard <> to").checkpoint()
        flows = {(r[0], r[1]): r[2] for r in wishes.groupBy("shard", "to").agg(F.sum("n")).collect()}
        quota = [(a, b, q) for (a, b), q in _quotas(flows, _room(state, capacity)).items()]
        if not quota:
            break
        # Running sums per pair of shards, over windows of a part of the groups each.
        part = wishes.withColumn("deal", F.pmod(F.xxhash64("link"), F.lit(SPREAD)))
        order = Window.partitionBy("shard", "to").orderBy("deal")
        before = part.groupBy("shard", "to", "deal").agg(F.sum("n").alias("s")).select("shard", "to", "deal", (F.sum("s").over(order) - F.col("s")).alias("before"))
        within = F.sum("n").over(Window.partitionBy("shard", "to", "deal").orderBy("link").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
        limits = F.broadcast(spark.createDataFrame(quota, "shard int, to int, quota long"))  # at most shards squared
        asked = part.withColumn("within", within).join(before, ["shard", "to", "deal"]).join(limits, ["shard", "to"])
        admitted = F.least(F.col("n"), F.greatest(F.lit(0), F.col("quota") - F.col("before") - F.col("within")))
        moves = asked.select("link", "shard", "to", admitted.alias("m")).where("m > 0")
        both_ends = F.explode(F.create_map(F.col("shard"), -F.col("m"), F.col("to"), F.col("m"))).alias("shard", "n")
        state = _changed(state, moves.select("link", both_ends))
    return state


def _unite(state: DataFrame, capacity: list[int]) -> DataFrame:
    """Cut groups move whole to a shard with room for them, while there is one, those that lack fewest members first."""
    while True:
        cut, room, change, after = _apart(state).checkpoint(), _room(state, capacity), [], (0, "")
        while len(change) < AT_ONCE:  # a group that lacks more members than any shard has room for can't move
            further = (F.col("apart") <= max(room)) & (F.struct("apart", "link") > F.struct(F.lit(after[0]).cast("long"), F.lit(after[1])))
            page = cut.where(further).orderBy("apart", "link").limit(AT_ONCE).collect()
            for link, apart, parts in page:
                here = dict(parts)
                lacking = {s: sum(here.values()) - here.get(s, 0) for s in range(len(room))}
                to = max((s for s in lacking if room[s] >= lacking[s]), key=lambda s: (room[s] - lacking[s], -s), default=None)
                if to is not None:
                    for s, n in [*((s, -n) for s, n in here.items() if s != to), (to, lacking[to])]:
                        room[s] -= n
                        change.append((link, s, n))
                after = (apart, link)
            if len(page) < AT_ONCE:
                break
        if not change:
            return state
        state = _changed(state, state.sparkSession.createDataFrame(change, STATE))


def balanced_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row; shards' counts differ by one at most.

    Size is the text's UTF-8 bytes plus 16, a null text having none.  Slots
    number each shard's rows from 0 without gaps.  Null texts link to each
    other, and so do repeated rows.  The same ids and texts give the same shards.
    """
    shared_dir(docs.sparkSession)
    text = F.col(f"`{text_col}`").cast("string")
    link = F.concat_ws("-", F.xxhash64(text), F.crc32(text), F.coalesce(F.octet_length(text), F.lit(-1)))
    rows = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), link.alias("link"),
    ).checkpoint()
    total = rows.count()
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    groups, room = rows.groupBy("link").agg(F.count("*").alias("n")).where("n > 1").checkpoint(), list(capacity)
    large = F.col("n") > total / shards / PARTS
    first = _place_large([tuple(r) for r in groups.where(large).collect()], room)
    others = _unite(propagate(_deal_in_turn(groups.where(~large), room), room), room)
    state = others.unionByName(docs.sparkSession.createDataFrame(first, STATE)).checkpoint()
    load = dict(state.groupBy("shard").agg(F.sum("n")).collect())
    end, fill = 0, []
    for s, c in enumerate(capacity):
        end += c - load.get(s, 0)
        fill.append(F.struct(F.lit(end).cast("long").alias("end"), F.lit(s).alias("shard")))
    upto = F.sum("n").over(Window.partitionBy("link").orderBy("shard"))
    spans = state.select("link", "n", "shard", upto.alias("end")).groupBy("link").agg(
        F.sum("n").alias("members"), F.array_sort(F.collect_list(F.struct("end", "shard"))).alias("spans")  # a span per shard at most
    )
    known = rows.join(spans, "link", "left").withColumn("family", F.when(F.col("members").isNull(), "").otherwise(F.col("link")))
    placed = _place(known, "family", F.coalesce("members", F.lit(LARGE + 1)) > LARGE, "doc_id")
    mine = F.filter(F.coalesce("spans", F.array(*fill)), lambda s: s["end"] > F.col("place"))
    settled = placed.select("doc_id", "size", "text_crc32", mine[0]["shard"].alias("shard"))
    return _place(settled, "shard", F.lit(True), "doc_id").withColumnRenamed("place", "slot")
