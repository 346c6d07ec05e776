"""Placing rows on shards by a weighted hash tree of regions, racks and shards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree; a region or rack weighs as much as its shards together."""

    shard: int
    region: int
    rack: int
    weight: float = 1.0


def even_topology(shards: int, per_rack: int = 2, racks_per_region: int = 2) -> list[Shard]:
    """Shards ``0 .. shards - 1`` of equal weight, filling racks and regions in order."""
    per_region = per_rack * racks_per_region
    return [Shard(i, i // per_region, i // per_rack) for i in range(shards)]


def weighted_draw(key: Column, level: str, weights: Mapping[int, float]) -> Column:
    """The child that wins a hash draw for ``key``, each with odds in proportion to its weight.

    Every child draws ``-ln(u) / weight`` from its own hash ``u`` of the key,
    and the smallest draw wins. A child's draw depends on nothing but the key
    and its own weight, so a changed weight moves keys only to or from that
    child.
    """
    draws = []
    for child, weight in sorted(weights.items()):
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{level}:{child}"), key), 11)
        u = (bits + F.lit(1)) / F.lit(float(2**53))
        draws.append(F.struct((-F.ln(u) / F.lit(float(weight))).alias("draw"), F.lit(child).alias("child")))
    return F.array_min(F.array(*draws))["child"]


def _weights(shards: Sequence[Shard], level: str) -> dict[int, float]:
    total: dict[int, float] = {}
    for s in shards:
        total[getattr(s, level)] = total.get(getattr(s, level), 0.0) + s.weight
    return total


def _descend(parent: Column, key: Column, shards: Sequence[Shard], above: str, level: str) -> Column:
    """The draw among the children of whichever node ``parent`` names."""
    out = None
    for node in sorted(_weights(shards, above)):
        own = weighted_draw(key, level, _weights([s for s in shards if getattr(s, above) == node], level))
        out = F.when(parent == node, own) if out is None else out.when(parent == node, own)
    return out


def assign_shards(df: DataFrame, key: str, topology: Sequence[Shard], name: str = "shard") -> DataFrame:
    """Add column ``name``, the shard of each row, drawn level by level down the tree.

    The place depends on the key and the topology alone. A shard added in a
    region of its own takes rows only into itself. A changed weight inside a
    region moves rows between that region and the others, and inside the
    racks whose weight changed. Rack numbers are unique over all regions and
    shards with weight 0 or less take nothing. A null key has a fixed place.
    """
    live = [s for s in topology if s.weight > 0]
    if not live:
        raise ValueError("the topology has no shard with a positive weight")
    return (
        df.withColumn("_region", weighted_draw(F.col(key), "region", _weights(live, "region")))
        .withColumn("_rack", _descend(F.col("_region"), F.col(key), live, "region", "rack"))
        .withColumn(name, _descend(F.col("_rack"), F.col(key), live, "rack", "shard"))
        .drop("_region", "_rack")
    )
