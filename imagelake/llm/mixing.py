"""Mixing sources to target weights by hierarchical budgeting.

The documents form a tree, such as domain, language, source.  A token budget is
handed down it by the target weights.  A branch that can't use its share (all its
documents, repeated as often as allowed) passes the rest to its siblings, and only
what the siblings can't use either goes up to the branches beside their parent.
Each leaf spends its budget on whole epochs over its documents and on a prefix of
one more epoch, in a seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from imagelake.llm.texts import saved

# Leaves are planned on the driver and sent to every task.
MOST_LEAVES = 100_000
# An epoch's order is cut into ranges of about so many documents; only the range
# in which the budget ends is looked at document by document.
RANGE = 4096

Path = tuple


def share_out(budget: float, wants: Mapping[str, float], room: Mapping[str, float]) -> dict[str, float]:
    """Divide a budget by weight, no part above its room; what one can't take
    goes to the others by weight."""
    given, open_parts = dict.fromkeys(wants, 0.0), {k for k in wants if wants[k] > 0}
    while open_parts:
        total = sum(wants[k] for k in open_parts)
        full = {k for k in open_parts if room[k] <= budget * wants[k] / total}
        if not full:
            return given | {k: budget * wants[k] / total for k in open_parts}
        for k in full:
            given[k] = room[k]
            budget -= room[k]
        open_parts -= full
    return given


def leaf_budgets(tokens: Mapping[Path, int], weights: Mapping[Path, float], budget: float,
                 epochs: float) -> dict[Path, float]:
    """Token budget of every leaf.  ``weights`` maps paths from the root to weights
    among siblings; a path not named weighs 1."""
    children: dict[Path, set] = {}
    room: dict[Path, float] = {}
    for path, n in tokens.items():
        for depth in range(len(path) + 1):
            room[path[:depth]] = room.get(path[:depth], 0) + n * epochs * (weights.get(path, 1) > 0)
            if depth:
                children.setdefault(path[:depth - 1], set()).add(path[:depth])
    planned, todo = {(): min(budget, room.get((), 0))}, [()]
    while todo:
        node = todo.pop()
        below = sorted(children.get(node, ()), key=str)
        planned |= share_out(planned[node], {c: weights.get(c, 1) for c in below}, {c: room[c] for c in below})
        todo += below
    return {path: planned[path] for path in tokens}


def mix(docs: DataFrame, levels: Sequence, weights: Mapping[Path, float], budget: float | None = None,
        epochs: int = 4, seed: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The chosen rows of ``docs`` with all their columns and ``epoch`` (0 for the
    first time a row is taken; any column of that name is replaced).

    ``levels`` are columns or expressions from the root down; null is a value like
    any other.  ``budget`` is in words between white space, as many as ``docs`` has
    if not given; a leaf goes over its part by less than one document.  Rows are
    taken ``epochs`` times at most.  Rows that repeat an id are chosen or left
    together; texts without words go with the rows before them in the order.
    """
    names = [f"level{i}" for i in range(len(levels))]
    level_columns = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in levels]
    words = F.coalesce(F.regexp_count(text_column, F.lit(r"\S+")), F.lit(0)).cast("long")
    rows = saved(docs.select(*(c.alias(n) for c, n in zip(level_columns, names)),
                             F.col(id_column).cast("string").alias("id"), words.alias("words")), "words")
    leaves = rows.groupBy(*names).agg(F.sum("words").alias("words"), F.count("*").alias("n")).limit(MOST_LEAVES + 1).collect()
    if len(leaves) > MOST_LEAVES:
        raise ValueError(f"the tree has more than {MOST_LEAVES} leaves")
    tokens = {tuple(r[n] for n in names): r.words for r in leaves}
    planned = leaf_budgets(tokens, weights, sum(tokens.values()) if budget is None else budget, epochs)
    plan = []
    for r in leaves:
        path = tuple(r[n] for n in names)
        whole, rest = divmod(planned[path], r.words) if r.words else (int(weights.get(path, 1) > 0), 0.0)
        if r.words and r.words - rest < 1e-6 * r.words:  # rounding just below a whole epoch
            whole, rest = whole + 1, 0.0
        plan.append((*path, int(whole), float(rest), max(1, r.n // RANGE)))
    schema = pa.schema([*((n, pa.string()) for n in names), ("whole", pa.int32()), ("rest", pa.float64()), ("ranges", pa.int64())])
    spark = docs.sparkSession
    plan = spark.createDataFrame(pa.Table.from_pylist([dict(zip(schema.names, p)) for p in plan], schema))

    def of_leaf(left: list, right: DataFrame):
        same = F.lit(True)
        for c, n in zip(left, names):
            same = same & c.eqNullSafe(right[n])
        return same

    def order(epoch, key):
        return F.xxhash64(F.lit(seed), epoch, key)

    # Where each leaf's last epoch ends: (order, id) of the last row taken.
    cut = plan.where("rest > 0")
    placed = (rows.join(F.broadcast(cut), of_leaf([rows[n] for n in names], cut))
              .select(*(rows[n] for n in names), "id", "words", "rest", order(F.col("whole"), F.col("id")).alias("at"), "ranges")
              .withColumn("range", F.floor((F.col("at") / 2.0**64 + 0.5) * F.col("ranges"))))
    leaf = Window.partitionBy(*names)
    sums = placed.groupBy(*names, "range", "rest").agg(F.sum("words").alias("words"))
    last = (sums.withColumn("before", F.sum("words").over(leaf.orderBy("range")) - F.col("words"))
            .where("before < rest AND before + words >= rest").select(*names, F.col("range").alias("last"), "before"))
    last = saved(last, "ranges")
    near = placed.join(F.broadcast(last), of_leaf([placed[n] for n in names], last) & (placed["range"] == last["last"]))
    ends = (near.select(*(placed[n] for n in names), "at", "id", "words", "rest", "before")
            .withColumn("upto", F.col("before") + F.sum("words").over(leaf.orderBy("at", "id")) - F.col("words"))
            .where("upto < rest").groupBy(*names).agg(F.max(F.struct("at", "id")).alias("end")))
    ends = saved(ends, "ends")
    full = (plan.join(F.broadcast(ends), of_leaf([plan[n] for n in names], ends), "left")
            .select(F.struct(*(plan[n] for n in names), "whole", "end").alias("leaf_plan")))
    this = F.struct(order(F.col("leaf_plan.whole"), F.col(id_column).cast("string")).alias("at"), F.col(id_column).cast("string").alias("id"))
    times = F.col("leaf_plan.whole") + F.coalesce(this <= F.col("leaf_plan.end"), F.lit(False)).cast("int")
    same = F.lit(True)
    for c, n in zip(level_columns, names):
        same = same & c.eqNullSafe(F.col(f"leaf_plan.{n}"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "epoch"]
    return (docs.join(F.broadcast(full), same).where(times > 0)
            .select(*kept, F.explode(F.sequence(F.lit(0), times - 1)).alias("epoch")))
