"""A Merkle manifest of a dataset, with a proof for every record.

Records are the leaves of one tree per group (a source, say), in order; every run
of 16 consecutive nodes is hashed to their parent until one node, the subroot, is
left. The subroots are the leaves of a last tree, whose top is the dataset's root.

Only every second level is stored. A stored node therefore stands for an aligned
subtree of up to 256 stored nodes below it; extracting proofs goes down from the
root, hashes the missing level of each subtree again from its stored nodes, hands
every node its siblings and keeps none of what it hashed. No group is gathered
anywhere: tasks see one subtree at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from techpulse.llm.tables import Scratch

#: Children of a node, and nodes below one stored node: two levels of them.
RUN, SUBTREE = 16, 16 * 16


def digest(*texts: Column | str) -> Column:
    """Lower-case hexadecimal SHA-256 of texts put together."""
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def record_digest(*columns: Column) -> Column:
    """A record's leaf: each value as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def group_key(name: Column) -> Column:
    """A key that sorts null first and all names by their bytes."""
    return F.coalesce(F.concat(F.lit("="), name.cast("string")), F.lit(""))


def numbered(rows: DataFrame, scratch: Scratch, *order: str) -> DataFrame:
    """Number ``rows`` from 0 within each ``tree`` (``position``) and count them (``size``).

    Spark sorts all rows by range; a row's number is its place in its task plus the
    rows of its tree in earlier tasks, so a large tree is spread over many tasks.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = scratch.save(ordered.withColumn("row", F.monotonically_increasing_id())).withColumn("task", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    tasks = placed.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    shifts = tasks.select("tree", "task", (F.sum("n").over(tree.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"),
                          F.sum("n").over(tree).alias("size"))
    return placed.join(shifts, ["tree", "task"]).withColumn("position", F.col("row") + F.col("shift")).drop("row", "task", "shift")


def _parents(digests: Column) -> Column:
    """The digests of all runs of 16 in an array of digests."""
    runs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / RUN).cast("int"))
    return F.transform(runs, lambda i: digest(F.array_join(F.slice(digests, i * RUN + 1, F.lit(RUN)), "")))


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Stored ``nodes`` by aligned subtree: the nodes in order, their digests, and the
    level above them, hashed again. ``levels`` tells how many levels there are above
    the nodes: none for a tree that has come down to one node, one up to 16."""
    kept = [c for c in nodes.columns if c not in ("tree", "position", "size")]
    subtrees = nodes.groupBy("tree", F.floor(F.col("position") / SUBTREE).alias("subtree")).agg(
        F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("position", *kept))).alias("nodes"))
    levels = F.when(F.col("size") == 1, 0).when(F.col("size") <= RUN, 1).otherwise(2)
    return subtrees.select("*", levels.alias("levels"), F.col("nodes.digest").alias("low")).withColumn("high", _parents(F.col("low")))


def _next_level(nodes: DataFrame) -> DataFrame:
    """The tops of all subtrees: the next level to store."""
    top = F.when(F.col("levels") == 0, F.col("low")[0]).when(F.col("levels") == 1, F.col("high")[0]).otherwise(_parents(F.col("high"))[0])
    return _subtrees(nodes).select("tree", F.col("subtree").alias("position"), F.ceil(F.col("size") / SUBTREE).alias("size"), top.alias("digest"))


@dataclass(frozen=True)
class Forest:
    """The stored levels of all trees, from the leaves (with their own columns) up to one node a tree."""

    levels: list[DataFrame]

    @classmethod
    def of(cls, leaves: DataFrame, scratch: Scratch) -> Forest:
        """Hash ``leaves`` (``tree``, ``position``, ``size``, ``digest`` and others) up to their tops."""
        levels, largest = [scratch.save(leaves)], leaves.agg(F.max("size")).first()[0] or 0
        while len(levels) == 1 or largest > 1:
            levels.append(scratch.save(_next_level(levels[-1].select("tree", "position", "size", "digest"))))
            largest = -(-largest // SUBTREE)
        return cls(levels)

    @property
    def tops(self) -> DataFrame:
        return self.levels[-1].select("tree", "digest")

    def proofs(self, above: DataFrame) -> DataFrame:
        """Every leaf with its ``proof``: from the leaf upwards, the siblings to its left
        and to its right, each put together to one text. ``above`` has the proof of each
        ``tree``'s top and may carry other columns along."""
        paths = above.withColumn("subtree", F.lit(0).cast("bigint"))
        for nodes in reversed(self.levels[1:-1]):
            paths = _handed_down(_subtrees(nodes), paths).drop("digest").withColumnRenamed("position", "subtree")
        return _handed_down(_subtrees(self.levels[0]), paths)


def _siblings(run: Column, at: Column) -> Column:
    return F.struct(F.array_join(F.slice(run, F.lit(1), at), "").alias("left"), F.array_join(F.slice(run, at + 2, F.lit(RUN)), "").alias("right"))


def _run_of(digests: Column, at: Column) -> Column:
    return F.slice(digests, F.floor(at / RUN).cast("int") * RUN + 1, F.lit(RUN))


def _handed_down(subtrees: DataFrame, paths: DataFrame) -> DataFrame:
    """Give each node of a subtree its siblings, followed by the proof of the subtree's top."""

    def with_proof(node: Column, i: Column) -> Column:
        own = _siblings(_run_of(F.col("low"), i), i % RUN)
        parent = F.floor(i / RUN).cast("int")
        upper = _siblings(_run_of(F.col("high"), parent), parent % RUN)
        within = F.slice(F.array(own, upper), F.lit(1), F.col("levels"))
        return F.struct(node.alias("node"), F.concat(within, F.col("proof")).alias("proof"))

    carried = [c for c in paths.columns if c not in ("tree", "subtree", "proof")]
    found = subtrees.join(paths, ["tree", "subtree"]).select("tree", *carried, F.explode(F.transform("nodes", with_proof)).alias("found"))
    return found.select("tree", *carried, "found.node.*", "found.proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda below, level: digest(level["left"], below, level["right"]))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings, level by level, from left to right."""
    return digest(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""))


def manifest(records: DataFrame, group: str, order: str, leaf: Column, *carried: Column) -> DataFrame:
    """Hash all ``records`` into one root and prove each of them.

    ``leaf`` is a record's digest (see ``record_digest``); the records of a ``group``
    are ordered by the column ``order``, equal ones by their digests. Returns
    ``record`` (a struct of the ``carried`` columns, which must be sortable), ``leaf``,
    ``subroot``, ``root`` and ``proof``. A null group is one of its own and comes
    first, as does a null in ``order``. Repeated records are leaves of their own; no
    records give no rows.
    """
    scratch = Scratch(records.sparkSession, "merkle")
    leaves = scratch.save(records.select(F.struct(*carried).alias("record"), group_key(F.col(group)).alias("tree"),
                                         F.col(order).alias("place"), leaf.alias("digest")))
    groups = Forest.of(numbered(leaves, scratch, "place", "digest").drop("place"), scratch)
    subroots = groups.tops.select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest")
    dataset = Forest.of(numbered(subroots, scratch, "member"), scratch)
    root = dataset.tops.first()
    start = dataset.tops.select("tree", F.array().cast("array<struct<left:string,right:string>>").alias("proof"))
    above = dataset.proofs(start).select(F.col("member").alias("tree"), F.col("digest").alias("subroot"), "proof")
    return groups.proofs(above).select("record", F.col("digest").alias("leaf"), "subroot", F.lit(root and root.digest).alias("root"), "proof")
