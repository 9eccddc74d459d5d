"""The links that comparing each bucket's members with a few hubs leaves out.

Hubs join most of a bucket cheaply. What is left are buckets whose members are in several groups:
there, every two members of different groups are compared on their full sets. Large buckets are
cut into blocks and each pair of blocks is a task's work of its own, a few matrix products.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.llm.components import connected_components
from acctflow.llm.scratch import Scratch

#: Columns of one matrix product, so that long sets don't need more memory.
WIDTH = 1 << 13


def common_values(values: np.ndarray, counts: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many values each set of `left` has in common with each of `right`; the sets stand one after another."""
    owner = np.repeat(np.arange(len(counts)), counts)
    _, column, seen = np.unique(values, return_inverse=True, return_counts=True)
    several = seen > 1
    kept = several[column]
    owner, column = owner[kept], (np.cumsum(several) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(several.sum()), WIDTH):
        a, b = np.searchsorted(column, (start, start + WIDTH))
        holds = np.zeros((len(counts), int(column[b - 1]) - start + 1), np.float32)
        holds[owner[a:b], column[a:b] - start] = 1
        common += holds[left] @ holds[right].T
    return common


def links_between_groups(threshold: int) -> Callable[[pa.Table], pa.Table]:
    """A group function: links (a, b) that join all components with a pair of sets at `threshold` percent or more."""
    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        ids, component, block = (cell.column(c).to_numpy() for c in ("id", "component", "block"))
        sets = cell.column("members_set").combine_chunks()
        counts = np.diff(sets.offsets.to_numpy())
        left, right = np.flatnonzero(block == cell.column("low")[0].as_py()), np.flatnonzero(block == cell.column("high")[0].as_py())
        common = common_values(sets.flatten().to_numpy(), counts, left, right)
        near = 100 * common >= threshold * (counts[left][:, None] + counts[right] - common)
        i, j = np.nonzero(near & (component[left][:, None] != component[right]))
        group, links = component.copy(), []
        for x, y in zip(left[i].tolist(), right[j].tolist()):
            if group[x] != group[y]:
                links.append((int(ids[x]), int(ids[y])))
                group[group == group[x]] = group[y]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return compare


def join_remaining(buckets: DataFrame, groups: DataFrame, read_sets: Callable[[DataFrame], DataFrame], threshold: int, scratch: Scratch, block: int) -> DataFrame:
    """`groups` (node, component) after also linking all near members (key, id) of each bucket.

    read_sets gives rows (id, members_set) of distinct values for a table of ids. block is the number of
    sets that are compared with as many others at once. Buckets of two are taken as compared.
    """
    placed = buckets.join(groups, F.col("id") == F.col("node"), "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    placed = scratch.save(placed, "placed")
    apart = placed.groupBy("key").agg(F.count("*").alias("members"), F.min("component").alias("least"), F.max("component").alias("most"))
    apart = apart.where("members > 2 and least <> most").select("key", F.ceil(F.col("members") / block).cast("int").alias("blocks"))
    apart = scratch.save(placed.join(apart, "key"), "apart")
    ids = scratch.save(apart.select("id").distinct(), "apart-ids")
    if ids.isEmpty():
        return groups
    sets = scratch.save(read_sets(ids), "apart-sets")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    cells = apart.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.select("key", "id", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = cells.join(sets, "id").groupBy("key", "low", "high").applyInArrow(links_between_groups(threshold), "a long, b long")
    found = scratch.save(found, "remaining-links")
    return connected_components(found.union(groups.select("node", "component")), scratch, "all-links")
