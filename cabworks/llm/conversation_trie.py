"""Prefix trie of conversations: which first turns they share, and what sharing saves.

A node is a distinct sequence of first turns; its members are the conversations that
begin with it. Conversations are dealt into shards. In a shard, every (position, turn)
has a bitset of the conversations with that turn there, and a walk from the root
intersects each node's bitset with the postings of the next position: the results are
its children, their popcounts are member counts. Shards then add up by node.

Sums over subtrees must count a node once, though many shards hold it. So a first walk
finds every node's smallest member, its owner. A conversation owns the nodes from some
depth down, and a second walk counts a node only where its owner is. Everything else
adds up over members, so a first turn shared by all conversations is one row a shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabworks.llm.staging import Stage

#: A shard ends at this many conversations, or turns.
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 200_000

ROOT = bytes(16)
_UNOWNED = 2**31 - 1


@dataclass
class Trie:
    """``nodes`` has a row for each node, ``ends`` one for each (node, conversation that ends there)."""

    nodes: DataFrame
    ends: DataFrame


def _turn_key() -> Column:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, keys, chars): what identifies each turn, in order, and its text's length."""
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), _turn_key().alias("key"),
                    F.length(F.coalesce("text", F.lit(""))).alias("chars"))
    rows = turns.select("conv_id", said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return (rows.where("conv_id IS NOT NULL").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("said")).alias("said"))
            .select("conv_id", F.col("said.key").alias("keys"), F.col("said.chars").alias("chars")))


class _Shard:
    """Bitsets over some conversations, bit i for the i-th smallest conv_id."""

    def __init__(self, rows: list):
        self.rows = sorted(rows, key=lambda r: r.conv_id)
        self.postings: list[dict[bytes, int]] = []
        self.longer = []
        for i, row in enumerate(self.rows):
            bit = 1 << i
            while len(self.postings) < len(row.keys):
                self.postings.append({})
                self.longer.append(0)
            for position, key in enumerate(row.keys):
                here = self.postings[position]
                here[key] = here.get(key, 0) | bit
                self.longer[position] |= bit
        self.longer.append(0)

    def walk(self) -> Iterator[tuple[bytes, int, int, int, int]]:
        """(key, parent's place in this order, depth, members, chars of the last text), parents first."""
        stack, place = [(ROOT, -1, 0, (1 << len(self.rows)) - 1, 0)], 0
        while stack:
            node = stack.pop()
            yield node
            key, _, depth, members, _ = node
            rest = members & self.longer[depth]
            while rest:
                first = self.rows[(rest & -rest).bit_length() - 1]
                turn = first.keys[depth]
                child = rest & self.postings[depth][turn]
                stack.append((hashlib.blake2b(key + turn, digest_size=16).digest(), place, depth + 1, child,
                              int(first.chars[depth])))
                rest ^= child
            place += 1

    def smallest(self, members: int) -> int:
        return self.rows[(members & -members).bit_length() - 1].conv_id

    def ending(self, members: int, depth: int) -> int:
        return members & ~self.longer[depth]


def _shards(frames: Iterator[pd.DataFrame]) -> Iterator[_Shard]:
    rows, turns = [], 0
    for frame in frames:
        for row in frame.itertuples(index=False):
            rows.append(row)
            turns += len(row.keys)
            if len(rows) >= SHARD_CONVERSATIONS or turns >= SHARD_TURNS:
                yield _Shard(rows)
                rows, turns = [], 0
    if rows:
        yield _Shard(rows)


def _count_members(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for shard in _shards(frames):
        yield pd.DataFrame([(key, depth, members.bit_count(), shard.ending(members, depth).bit_count(),
                             shard.smallest(members)) for key, _, depth, members, _ in shard.walk()],
                           columns=["key", "depth", "members", "ending", "owner"])


def _measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for shard in _shards(frames):
        leaves, owners = 0, [0] * (len(shard.longer) + 1)
        for i, row in enumerate(shard.rows):
            leaves |= int(row.leaf) << i
            for depth in range(int(row.owned_from), len(row.keys) + 1):
                owners[depth] |= 1 << i
        nodes = list(shard.walk())
        saved = [(members.bit_count() - (members & owners[depth]).bit_count()) * chars
                 for _, _, depth, members, chars in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            saved[nodes[i][1]] += saved[i]
        out = []
        for (key, parent, depth, members, _), chars in zip(nodes, saved):
            ending, ends = shard.ending(members, depth), []
            while ending:
                ends.append(shard.smallest(ending))
                ending &= ending - 1
            out.append((key, nodes[parent][0] if depth else None, depth, shard.smallest(members), members.bit_count(),
                        (members & owners[depth + 1]).bit_count(), (members & leaves).bit_count(), chars, ends))
        yield pd.DataFrame(out, columns=["key", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves",
                                         "saved_chars", "ends"])


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of conversations given as rows of (conv_id, turn, role, text).

    ``nodes``: key, conv_id (smallest member), depth, parent_conv_id (null for the
    root), n_convs (members), n_children, n_leaves (childless nodes of its subtree,
    itself included) and saved_chars: the characters that need not be read again if
    each node of the subtree is read once instead of once a member.
    ``ends``: key, conv_id of each conversation that has no turn after the node.

    ``conversations`` may name more conv_ids; those without turns end at the root.
    Turns are ordered by turn (null first), then role, then a hash of role and text,
    so ties have one result; repeated rows are repeated turns. Null roles and texts
    are empty. Rows without a conv_id belong to no conversation and are left out.
    Without conversations there are no nodes. Other columns are ignored. A task holds
    16 bytes for each turn of a conversation, never its texts.
    """
    stage = Stage(turns.sparkSession, "trie")
    sequences = stage.write(_sequences(turns, conversations))
    counted = sequences.mapInPandas(_count_members, "key binary, depth int, members long, ending long, owner long")
    owned = (counted.groupBy("key").agg(F.min("owner").alias("conv_id"), F.min("depth").alias("depth"),
                                        (F.sum("members") == F.sum("ending")).alias("leaf"))
             .groupBy("conv_id").agg(F.min("depth").alias("owned_from"), F.max("leaf").alias("leaf")))
    known = sequences.join(owned, "conv_id", "left").select(
        "conv_id", "keys", "chars", F.coalesce("owned_from", F.lit(_UNOWNED)).alias("owned_from"),
        F.coalesce("leaf", F.lit(False)).alias("leaf"))
    parts = stage.write(known.mapInPandas(_measure, """
        key binary, parent binary, depth int, conv_id long, n_convs long, n_children long, n_leaves long,
        saved_chars long, ends array<long>"""))
    sums = ("n_convs", "n_children", "n_leaves", "saved_chars")
    nodes = parts.groupBy("key", "parent", "depth").agg(F.min("conv_id").alias("conv_id"),
                                                        *[F.sum(c).alias(c) for c in sums])
    parents = parts.groupBy(F.col("key").alias("parent")).agg(F.min("conv_id").alias("parent_conv_id"))
    return Trie(nodes.join(parents, "parent", "left").select("key", "conv_id", "depth", "parent_conv_id", *sums),
                parts.select("key", F.explode("ends").alias("conv_id")))


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    key, digest = None, None
    for frame in frames:
        out = []
        for node, ids in frame.groupby("key", sort=False)["conv_id"]:
            listed = ",".join(map(str, ids)).encode()
            if node == key:
                digest.update(b"," + listed)
                continue
            if key is not None:
                out.append((key, digest.hexdigest()))
            key, digest = node, hashlib.sha256(listed)
        yield pd.DataFrame(out, columns=["key", "ends_sha256"])
    if key is not None:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "ends_sha256"])


def end_digests(trie: Trie) -> DataFrame:
    """(key, ends_sha256): digest of the ascending, comma-joined conv_ids that end at a node.

    Ids are streamed in order, so a node where most conversations end needs no memory.
    Nodes where none ends have no row.
    """
    return (trie.ends.repartition("key").sortWithinPartitions("key", "conv_id")
            .mapInPandas(_digests, "key binary, ends_sha256 string"))
