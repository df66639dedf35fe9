"""How central each node of a directed graph is.

A node passes its influence on in equal parts along its links, and every node
has some of its own.  Repeating this settles at the one solution.  A round is
one join of the links with the nodes' influence and one sum per node, combined
before the shuffle; every few rounds the result is checkpointed, so a lost
executor costs no more than those.  The next rounds start from the mix of the
last ones that is nearest to the solution, which saves up to half of them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.session import shared_work_dir

ROUNDS_PER_JOB = 4

# A node's links lie in rows of about this many.
LINKS_PER_ROW = 1_000


def _held_links(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(src, part, targets)``: the part of its influence that ``src`` passes to each of ``targets``.
    A row without weight from each node to itself keeps those that no link reaches."""
    outs = links.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    row = F.pmod(F.xxhash64("dst"), F.ceil(F.col("out") / LINKS_PER_ROW))
    rows = links.join(outs, "src").groupBy("src", (1 / F.col("out")).alias("part"), row.alias("row"))
    itself = nodes.select(F.col("id").alias("src"), F.lit(0.0).alias("part"), F.array("id").alias("targets"))
    return rows.agg(F.collect_list("dst").alias("targets")).drop("row").unionByName(itself).checkpoint()


def _pass_on(held: DataFrame, state: DataFrame, damping: float) -> DataFrame:
    told = state.select(F.col("id").alias("src"), "influence").hint("shuffle_hash")
    reached = held.join(told, "src").select(F.explode("targets").alias("id"), (F.col("part") * F.col("influence")).alias("part"))
    return reached.groupBy("id").agg((1 + damping * F.sum("part")).alias("influence"))


def _nearest_mix(products: np.ndarray) -> list[float]:
    """Shares, 1 in all, by which the rounds' changes cancel out best, from the changes' inner products."""
    shares = np.linalg.lstsq(products / np.trace(products), np.ones(len(products)), rcond=1e-13)[0]
    return (shares / shares.sum()).tolist()


def link_influence(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-5, max_jobs: int = 50
) -> DataFrame:
    """``(id, influence)`` of all distinct ``id`` in ``nodes``, which sum to 1.

    ``links`` are distinct ``(src, dst)`` between these nodes.  What reaches a
    node that no link leaves is spread over all nodes alike; since that adds
    the same to each as its own influence does, dividing by the sum at the end does it.
    Ends once no node changes by more than ``tolerance`` of its influence in a
    round; an error follows if ``max_jobs`` do not suffice."""
    shared_work_dir(nodes.sparkSession)
    nodes = nodes.select("id").checkpoint()
    start = F.lit(1 / (1 - damping))
    if nodes.isEmpty():
        return nodes.select("id", start.alias("influence"))
    held = _held_links(nodes, links)
    state = nodes.withColumn("v0", start)
    for _ in range(max_jobs):
        known = len(state.columns) - 1
        last = state.select("id", F.col(f"v{known - 1}").alias("influence"))
        for i in range(known, known + ROUNDS_PER_JOB):
            last = _pass_on(held, last, damping)
            # Spark sends each round's sums once, for the next round and for this join.
            state = state.join(last.withColumnRenamed("influence", f"v{i}").hint("shuffle_hash"), "id")
        state = state.checkpoint()
        rounds = [F.col(c) for c in state.columns[1:]]
        # No solution is below 1 before the division by the sum.
        changes = [(b - a) / F.greatest(rounds[-1], F.lit(1.0)) for a, b in zip(rounds, rounds[1:])]
        now, change, *products = state.agg(
            F.sum(rounds[-1]), F.max(F.abs(changes[-1])), *(F.sum(a * b) for a in changes for b in changes)
        ).first()
        if change <= tolerance:
            return state.select("id", (rounds[-1] / now).alias("influence"))
        shares = _nearest_mix(np.reshape(products, (len(changes), -1)))
        # A round turns a mix of its inputs into the same mix of its results, so both are known.
        mixes = [sum(s * v for s, v in zip(shares, values)) for values in (rounds, rounds[1:])]
        state = state.select("id", *(mix.alias(f"v{i}") for i, mix in enumerate(mixes)))
    raise RuntimeError(f"influence still changes by {change:.1e} after {max_jobs * ROUNDS_PER_JOB} rounds")
