"""The trie of conversation prefixes: which conversations begin with the same turns, and what sharing them saves.

Each turn becomes a fixed-width id, so a conversation is a byte key and a shared beginning a common key prefix.
The distinct keys are range-sorted over the cluster. Tasks put consecutive runs of them into adaptive radix trees,
where only depths at whole turns are nodes of the trie. Since runs are sorted, only the nodes that a run's first key
shares with the key before it, or its last with the key after it, can also lie in other runs; these few are
added up by an aggregation, all others are complete. Every measure counts a shared node in the first run that has
it, so parts simply add up and a beginning that most conversations share costs one row a run.

Defined cases: turns are ordered by number, null numbers first, then by the id of role and text; a null role or
text counts as empty; repeated rows are repeated turns; rows without a conversation id are left out; a
conversation without turns, which only `conversations` can name, ends at the root. A conversation's key (24 bytes
a turn) is one cell, so a conversation can have up to some 80 million turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cifload.llm.radix_tree import RadixTree
from cifload.llm.staging import staged

WIDTH = 24  # bytes of a turn id: 20 of a hash of role and text, 4 for the text's length, all big-endian
_NODES = ("node binary, parent binary, shared boolean, depth long, conv_id long, parent_conv_id long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def turn_id(role: Column, text: Column) -> Column:
    """The turn's id in hex; the role's length keeps role and text apart."""
    whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.substring(F.sha2(whole, 256), 1, 40), F.lpad(F.hex(F.length(text)), 8, "0"))


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, key): the ids of each conversation's turns, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ids = turns.where("conv_id is not null").select("conv_id", "turn", turn_id(role, text).alias("id"))
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list(F.when(F.col("id").isNotNull(), F.struct("turn", "id"))))
    return ids.groupBy("conv_id").agg(F.unhex(F.array_join(ordered["id"], "")).alias("key"))


def _hashed_lists(members: DataFrame, run: int = 100_000) -> DataFrame:
    """(end, ends_sha256) for rows (end, conv_id): the SHA-256 of each end's ids, ascending and comma-joined.

    Tasks join the ids of their range to long strings first, so the one task that has to hash a very
    common end from start to finish reads few rows, one after the other."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, ids = None, []

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"end": end, "first": ids[0], "ids": ",".join(map(str, ids))}], _RUN)

        for batch in batches:
            rows = []
            for next_end, conv_id in zip(batch.column("end").to_pylist(), batch.column("conv_id").to_pylist()):
                if ids and (next_end != end or len(ids) == run):
                    rows.append({"end": end, "first": ids[0], "ids": ",".join(map(str, ids))})
                    ids = []
                end = next_end
                ids.append(conv_id)
            yield from pa.Table.from_pylist(rows, _RUN).to_batches()
        if ids:
            yield row()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, state = None, None
        for batch in batches:
            done = []
            for next_end, ids in zip(batch.column("end").to_pylist(), batch.column("ids").to_pylist()):
                if next_end == end:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append({"end": end, "ends_sha256": state.hexdigest()})
                end, state = next_end, hashlib.sha256(ids.encode())
            yield from pa.Table.from_pylist(done, _ENDS).to_batches()
        if state:
            yield pa.RecordBatch.from_pylist([{"end": end, "ends_sha256": state.hexdigest()}], _ENDS)

    runs = (members.repartitionByRange("end", "conv_id").sortWithinPartitions("end", "conv_id")
            .mapInArrow(join, "end binary, first long, ids string"))
    return (runs.repartition("end").sortWithinPartitions("end", "first")
            .mapInArrow(digest, "end binary, ends_sha256 string"))


_RUN = pa.schema([("end", pa.binary()), ("first", pa.int64()), ("ids", pa.string())])
_ENDS = pa.schema([("end", pa.binary()), ("ends_sha256", pa.string())])


def _shared_turns(a: bytes, b: bytes) -> int:
    """With how many equal turns two keys begin."""
    low, high = 0, min(len(a), len(b)) // WIDTH
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low * WIDTH:middle * WIDTH] == b[low * WIDTH:middle * WIDTH] else (low, middle - 1)
    return low


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to sorted rows their task and place in it, and how many turns each key shares with the one before
    and the one after it (null at the task's borders)."""
    part, place, held = TaskContext.get().partitionId(), 0, None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            shared = None if held is None else _shared_turns(held["key"], row["key"])
            if held is not None:
                out.append({**held, "after": shared})
            held = {**row, "part": part, "place": place, "before": shared}
            place += 1
        yield from pa.Table.from_pylist(out, _SORTED).to_batches()
    if held is not None:
        yield pa.RecordBatch.from_pylist([{**held, "after": None}], _SORTED)


_KEYS = [("key", pa.binary()), ("conv_id", pa.int64()), ("n", pa.int64()), ("ends_sha256", pa.string())]
_SORTED = pa.schema([*_KEYS, ("part", pa.int64()), ("place", pa.int64()), ("before", pa.int64()), ("after", pa.int64())])
_SORTED_DDL = "key binary, conv_id long, n long, ends_sha256 string, part long, place long, before long, after long"


def _sorted_keys(keys: DataFrame) -> DataFrame:
    """All distinct keys in order, each with the turns it shares with its neighbours; -1 where there is none."""
    rows = staged(keys.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(_neighbours, _SORTED_DDL), "sorted-keys")
    # The first and last key of each task meet their neighbours in one task: two rows a task.
    border = rows.where("before is null or after is null")
    met = (border.select("key", "conv_id", "n", F.to_json(F.struct("part", "place")).alias("ends_sha256"))
           .coalesce(1).sortWithinPartitions("key").mapInArrow(_neighbours, _SORTED_DDL))
    at = F.from_json("ends_sha256", "part long, place long")
    met = met.select(at["part"].alias("part"), at["place"].alias("place"), F.coalesce("before", F.lit(-1)).alias("b"), F.coalesce("after", F.lit(-1)).alias("a"))
    return rows.join(F.broadcast(met), ["part", "place"], "left").select(
        "part", "place", "key", "conv_id", "n", "ends_sha256", F.coalesce("before", "b").alias("before"), F.coalesce("after", "a").alias("after"))


def _trie_nodes(run: list[dict]) -> list[dict]:
    """The nodes of the trie of a run of consecutive keys, put into a radix tree."""
    tree = RadixTree()
    for row in run:
        tree.insert(row["key"], row)
    # Nodes that the run before has too, and those that a neighbouring run has: by depth on the outer keys.
    before, after = run[0]["before"], run[-1]["after"]
    nodes: list[dict] = []
    root = {"up": None, "node": b"", "depth": 0, "size": 0, "first": True, "last": True}
    stack = [(tree.root, root, b"")]
    while stack:
        found, above, pending = stack.pop()
        path = pending + found.path
        whole = len(path) - len(path) % WIDTH
        here = above
        if found is tree.root:
            nodes.append(root)
        for at in range(0, whole, WIDTH):
            turn, depth = path[at:at + WIDTH], here["depth"] + 1
            here = {"up": here, "node": hashlib.blake2b(here["node"] + turn, digest_size=20).digest(), "depth": depth,
                    "size": int.from_bytes(turn[-4:], "big"),
                    "first": here["first"] and run[0]["key"][(depth - 1) * WIDTH:depth * WIDTH] == turn,
                    "last": here["last"] and run[-1]["key"][(depth - 1) * WIDTH:depth * WIDTH] == turn}
            nodes.append(here)
        if found.value is not None:
            here["end"] = found.value
        stack.extend((child, here, path[whole:]) for child in found.in_order())
    for node in nodes:
        end = node.get("end")
        node |= {"conv_id": end and end["conv_id"], "n_convs": end["n"] if end else 0, "n_children": 0, "n_leaves": 0,
                 "saved_tokens": 0, "ends_sha256": end and end["ends_sha256"], "childless": True,
                 "seen": node["first"] and node["depth"] <= before}
        node["shared"] = node["seen"] or (node["last"] and node["depth"] <= after)
    for node in reversed(nodes):  # children come after their parents
        node["saved_tokens"] += node["size"] * (node["n_convs"] - (not node["seen"]))
        if node["childless"] and not (node["last"] and len(run[-1]["key"]) == node["depth"] * WIDTH and after == node["depth"]):
            node["n_leaves"] = 1
        up = node["up"]
        if up:
            up["childless"] = False
            up["n_convs"] += node["n_convs"]
            up["n_children"] += not node["seen"]
            up["n_leaves"] += node["n_leaves"]
            up["saved_tokens"] += node["saved_tokens"]
            up["conv_id"] = node["conv_id"] if up["conv_id"] is None else min(up["conv_id"], node["conv_id"])
    for node in nodes:
        up = node["up"]
        node["parent"] = up["node"] if up and up["shared"] else None
        node["parent_conv_id"] = up["conv_id"] if up and not up["shared"] else None
    return nodes


_ARROW_NODES = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("shared", pa.bool_()),
                          *[(n, pa.int64()) for n in ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")],
                          ("ends_sha256", pa.string())])


def _trees(run_bytes: int):
    """Cut sorted keys into runs without gaps, of about `run_bytes` at most, and give the nodes of each."""
    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, held = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                gap = run and (row["part"], row["place"]) != (run[-1]["part"], run[-1]["place"] + 1)
                if run and (gap or held + len(row["key"]) > run_bytes):
                    yield from pa.Table.from_pylist(_trie_nodes(run), _ARROW_NODES).to_batches()
                    run, held = [], 0
                run.append(row)
                held += len(row["key"])
        if run:
            yield from pa.Table.from_pylist(_trie_nodes(run), _ARROW_NODES).to_batches()

    return trees


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, run_bytes: int = 1 << 20) -> DataFrame:
    """One row per distinct beginning of conversations (conv_id, turn, role, text), the empty one included.

    conv_id is the smallest conversation that begins so and depth the number of turns: together the node's key.
    parent_conv_id names the node one turn shorter, n_convs counts the conversations, n_children the next turns,
    n_leaves the childless nodes below (or the node itself); saved_tokens is the text length (code points) that
    keeping each shared turn once saves at and below the node, and ends_sha256 the hash of the ids that end here."""
    keyed = staged(conversation_keys(turns, conversations).withColumn("end", F.unhex(F.sha2("key", 256))), "conversation-keys")
    ends = _hashed_lists(keyed.select("end", "conv_id"))
    distinct = keyed.groupBy("end", "key").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"))
    keys = distinct.join(ends, "end").select("key", "conv_id", "n", "ends_sha256")
    nodes = staged(_sorted_keys(keys).mapInArrow(_trees(run_bytes), _NODES), "trie-nodes")
    measures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    joined = staged(nodes.where("shared").groupBy("node", "depth").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(m).alias(m) for m in measures], F.max("ends_sha256").alias("ends_sha256")), "shared-nodes")
    every = nodes.where("not shared").drop("shared").unionByName(joined)
    # A parent that lies in several runs is known only now; adaptive execution broadcasts them or splits common ones.
    parents = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    return every.join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("found", "parent_conv_id").alias("parent_conv_id"), *measures,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
