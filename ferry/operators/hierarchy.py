"""Walking parent pointers to the root of a forest, by pointer doubling.

Each round joins every unresolved node with the current state of its pointer
target, so the distance covered doubles per round and a chain of length L takes
about log2(L) rounds. Every round is a distributed join; the state is
checkpointed to the shared folder so lineage stays short and a lost executor
only costs the current round.

Stopping rule: after round k an unresolved node on an acyclic chain of length L
leaves at least L - 2^k + 1 unresolved nodes behind it, so once the unresolved
count U satisfies U <= 2^k every acyclic node resolves in the next round; what is
left after that round runs into a cycle, and by then its pointer stands on it. The
pointers of these nodes are therefore exactly the nodes on cycles.

Chains of ids are built in a second walk over nodes that have an end, since the chain
of a node on or below a cycle would grow with every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.session import shared_folder


def _follow(linked: DataFrame, with_chain: bool) -> DataFrame:
    """Double the pointers of (node, eff) rows until all acyclic nodes are resolved.

    Returns ``node, anc, dist, seg, done``: where the pointer stands, how far it has
    come and over which nodes (empty without ``with_chain``).
    """
    ids = f"array<{linked.schema['node'].dataType.simpleString()}>"
    is_root = F.col("eff").isNull()
    start = F.when(~is_root, F.array("node")) if with_chain else F.lit(None)
    state = linked.select(
        "node",
        F.coalesce("eff", "node").alias("anc"),
        F.when(is_root, F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.coalesce(start, F.array()).cast(ids).alias("seg"),
        is_root.alias("done"),
    ).checkpoint()
    unresolved = state.where(~F.col("done")).count()
    span, last_round = 1, False
    while unresolved > 0 and not last_round:
        last_round = unresolved <= span
        look = state.select(*[F.col(c).alias(f"l_{c}") for c in state.columns])
        open_rows = state.where(~F.col("done"))
        stepped = open_rows.join(look, open_rows["anc"] == look["l_node"], "inner").select(
            "node",
            F.col("l_anc").alias("anc"),
            (F.col("dist") + F.col("l_dist")).alias("dist"),
            F.concat("seg", "l_seg").alias("seg"),
            F.col("l_done").alias("done"),
        )
        state = state.where(F.col("done")).unionByName(stepped).checkpoint()
        span *= 2
        unresolved = state.where(~F.col("done")).count()
    return state


def walk_to_root(
    nodes: DataFrame,
    id_col: str,
    parent_col: str,
    self_parent_is_root: bool = False,
    with_chain: bool = True,
    stop_at_cycles: bool = False,
) -> DataFrame:
    """For each node (unique ``id_col``), follow ``parent_col`` up to a root.

    A parent that is NULL or not a node ends the walk (the node is a root). A node
    that is its own parent is a root when ``self_parent_is_root``, otherwise a
    cycle. Returns ``node, root, depth`` and, with ``with_chain``, ``chain``: the
    ids from the node up to and including the root. Nodes whose walk revisits a
    node get NULL root, depth and chain; with ``stop_at_cycles`` only the nodes on a
    cycle do, and the walk of those below it ends at the last node before it.
    """
    shared_folder(nodes.sparkSession)  # make sure checkpoints have a home
    base = nodes.select(F.col(id_col).alias("node"), F.col(parent_col).alias("parent"))
    known = base.select(F.col("node").alias("pid"))
    parent_ok = F.col("pid").isNotNull()
    if self_parent_is_root:
        parent_ok = parent_ok & (F.col("pid") != F.col("node"))
    linked = base.join(known, base["parent"] == known["pid"], "left").select(
        "node", F.when(parent_ok, F.col("pid")).alias("eff")
    )
    state = _follow(linked, with_chain=False)
    endless = state.where(~F.col("done"))
    if stop_at_cycles:
        endless = endless.select(F.col("anc").alias("node")).distinct()
        on_cycle = endless.select(F.col("node").alias("c_node"))
        linked = (
            linked.join(endless, "node", "left_anti")
            .join(on_cycle, F.col("eff") == F.col("c_node"), "left")
            .select("node", F.when(F.col("c_node").isNull(), F.col("eff")).alias("eff"))
        )
    else:
        linked = linked.join(endless, "node", "left_anti")
    if with_chain or stop_at_cycles:
        state = _follow(linked, with_chain)
    found = state.where("done").select(
        "node",
        F.col("anc").alias("root"),
        F.col("dist").alias("depth"),
        *([F.concat("seg", F.array("anc")).alias("chain")] if with_chain else []),
    )
    return found.unionByName(endless.select("node"), allowMissingColumns=True)
