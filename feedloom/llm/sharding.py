"""Assign documents to shards with weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child draws an arrival time from a hash of the document id and its own path. The time
is exponentially distributed with the child's weight as its rate, and the earliest child is selected, so
children receive documents in proportion to their weights. Changing a weight affects only that node's draws:
documents move into or out of the subtrees whose weights changed, never between two others.

Adding a shard would normally cause extra data movement, since a heavier rack attracts documents to all its
shards, not just the new one. To avoid this, a tree may have *vacant* slots, weighted and hashed like shards.
If a subtree's earliest slot is vacant, the subtree is delayed until its first real shard arrives. The
exponential distribution is memoryless, so real shards still get their exact shares, and filling a vacant
slot moves documents only to the new shard.
"""

from __future__ import annotations

import dataclasses
import functools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.documents import restore_columns, to_working_table
from feedloom.llm.expressions import uniform
from feedloom.llm.queues import assign_queue_offsets

LEVELS = ("region", "rack", "shard")


@dataclasses.dataclass(frozen=True)
class Slot:
    """A location for one shard, identified within its rack by ``bay``. It is vacant if ``shard`` is ``None``."""

    region: str
    rack: str
    bay: str
    shard: int | None
    weight: float = 1.0

    @property
    def path(self) -> tuple[str, str, str]:
        return self.region, self.rack, self.bay


def build_uniform_layout(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Slot]:
    """Fill racks and regions in order with equally weighted shards, leaving the rest of the last region vacant.

    Adding one shard moves a proportional share of the documents into it and leaves all others in place.
    """
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Slot(
            f"region-{i // shards_per_region}",
            f"rack-{i // shards_per_rack}",
            f"bay-{i}",
            i if i < n_shards else None,
        )
        for i in range(math.ceil(n_shards / shards_per_region) * shards_per_region)
    ]


def assign_shards(
    docs: DataFrame,
    layout: Sequence[Slot],
    *,
    next_layout: Sequence[Slot] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``region``, ``rack``, ``shard`` and ``position`` within the shard to ``docs``.

    Positions are contiguous from 0, in a random order determined by ``seed``. If ``next_layout`` is given,
    ``next_shard`` holds the document's shard under that layout.

    The shard depends only on the id and the layout, so duplicate texts and documents from one source are
    distributed like any others, and null, empty or long texts have no effect. Rows with the same id, or a
    null id, share a shard but get distinct positions.
    """
    df = _descend(to_working_table(docs), layout)
    output_cols = [*LEVELS, "position"]
    df = df.withColumns(
        {level: _get_assigned_slot_field(layout, level) for level in LEVELS}
    )
    if next_layout is not None:
        df = _descend(df, next_layout).withColumn(
            "next_shard", _get_assigned_slot_field(next_layout, "shard")
        )
        output_cols.append("next_shard")
    weights = {slot.shard: slot.weight for slot in layout if slot.shard is not None}
    total_weight = sum(weights.values())
    shares = [weights.get(shard, 0) / total_weight for shard in range(max(weights) + 1)]
    return restore_columns(
        assign_queue_offsets(df, "shard", shares, F.lit(1), "position", seed),
        docs,
        *output_cols,
    )


def write_shards(
    docs: DataFrame, layout: Sequence[Slot], output_dir: str, *, seed: int = 0
) -> None:
    """Write ``docs`` to a new directory partitioned as ``region=/rack=/shard=``, with consecutive positions per file."""
    sort_cols = [*LEVELS, "position"]
    sharded_df = assign_shards(docs, layout, seed=seed)
    sharded_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.partitionBy(*LEVELS).parquet(output_dir)


@dataclasses.dataclass(frozen=True)
class _Node:
    """A subtree, identified by the layout index of its first slot."""

    path: tuple[str, ...]
    slots: dict[int, Slot]

    @property
    def number(self) -> int:
        return min(self.slots)

    @functools.cached_property
    def children(self) -> list[_Node]:
        slots_by_path: dict[tuple[str, ...], dict[int, Slot]] = {}
        for index, slot in self.slots.items():
            slots_by_path.setdefault(slot.path[: len(self.path) + 1], {})[index] = slot
        return [_Node(path, slots) for path, slots in slots_by_path.items()]

    @property
    def open_children(self) -> list[_Node]:
        return [
            child
            for child in self.children
            if any(slot.shard is not None for slot in child.slots.values())
        ]

    def draw(self) -> Column:
        weight = math.fsum(slot.weight for slot in self.slots.values())
        return -F.log(uniform(F.lit("/".join(self.path)), F.col("doc"))) / weight

    def arrival(self) -> Column:
        """Return this node's draw plus the delay between its earliest slot and its earliest real shard."""
        if all(slot.shard is not None for slot in self.slots.values()):
            return self.draw()
        first_shard_arrival = _least([child.arrival() for child in self.open_children])
        return self.draw() + (
            first_shard_arrival - _least([child.draw() for child in self.children])
        )

    def winner(self) -> Column:
        children = self.open_children
        candidates = [
            F.struct(child.arrival().alias("at"), F.lit(child.number).alias("node"))
            for child in children
        ]
        return _least(candidates)["node"]


def _descend(df: DataFrame, layout: Sequence[Slot]) -> DataFrame:
    """Set ``node`` to the layout index of each row's slot. Only nodes on the row's path evaluate their children."""
    _validate_layout(layout)
    df, nodes = df.withColumn("node", F.lit(0)), [_Node((), dict(enumerate(layout)))]
    for _ in LEVELS:
        df = df.withColumn(
            "node",
            F.coalesce(*(F.when(F.col("node") == n.number, n.winner()) for n in nodes)),
        )
        nodes = [child for node in nodes for child in node.open_children]
    return df


def _get_assigned_slot_field(layout: Sequence[Slot], field: str) -> Column:
    return F.lit([getattr(slot, field) for slot in layout])[F.col("node")]


def _least(values: Sequence[Column]) -> Column:
    return F.least(*values) if len(values) > 1 else values[0]


def _validate_layout(layout: Sequence[Slot]) -> None:
    shards = [slot.shard for slot in layout if slot.shard is not None]
    if not shards or min(shards) < 0 or len(set(shards)) < len(shards):
        raise ValueError(
            "a layout needs at least one shard, and each shard a number of its own from 0 up"
        )
    if len({slot.path for slot in layout}) < len(layout) or not all(
        slot.weight > 0 for slot in layout
    ):
        raise ValueError("each slot needs a path of its own and a positive weight")
