"""Mixing sources to target weights by budgets that descend a tree of domains, languages and sources."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.common import read, stored

OTHER = "other"  # stands for every value that the tree doesn't name, null included
SLICES = 4096  # parts of a leaf's shuffled order, of which one is looked at row by row
SEED = 7


@dataclass(frozen=True)
class Node:
    """A branch of the mixture: its weight among its siblings, and its own branches by name."""
    weight: float
    children: dict[str, Node] = field(default_factory=dict)


# Domain, language, source.
SOURCES = {**{f"src{i}": Node(1) for i in range(20)}, OTHER: Node(1)}
LANGUAGES = {"en": Node(0.55, SOURCES), "de": Node(0.15, SOURCES), "fr": Node(0.15, SOURCES), "es": Node(0.1, SOURCES),
             OTHER: Node(0.05, SOURCES)}
TREE = Node(1, {"long_form": Node(0.6, LANGUAGES), "short_form": Node(0.4, LANGUAGES)})
LONG_FORM_BYTES = 4000


def leaves(node: Node, path: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    return [leaf for name, child in node.children.items() for leaf in leaves(child, (*path, name))] or [path]


def budgets(tree: Node, capacity: dict[tuple[str, ...], float], total: float) -> dict[tuple[str, ...], float]:
    """Tokens to take from each leaf so that the mixture comes as near to the tree's weights as supply allows.

    A node shares its budget among its children by weight.  What a child can't supply goes to its
    siblings, by their weights, as long as they can give more; only what they all lack is left to the
    node's own siblings.
    """
    supply: dict[tuple[str, ...], float] = {}

    def add(node: Node, path: tuple[str, ...]) -> float:
        supply[path] = sum(add(c, (*path, n)) for n, c in node.children.items()) if node.children else capacity.get(path, 0)
        return supply[path]

    given: dict[tuple[str, ...], float] = {}

    def share(node: Node, path: tuple[str, ...], budget: float) -> None:
        if not node.children:
            given[path] = budget
            return
        open_, parts = {n: c.weight for n, c in node.children.items() if c.weight > 0}, dict.fromkeys(node.children, 0.0)
        while open_:
            unit = budget / sum(open_.values())
            short = [n for n, weight in open_.items() if supply[*path, n] <= weight * unit]
            for n in short or open_:
                parts[n] = supply[*path, n] if short else open_[n] * unit
            if not short:
                break
            budget -= sum(parts[n] for n in short)
            open_ = {n: w for n, w in open_.items() if n not in short}
        for n, child in node.children.items():
            share(child, (*path, n), parts[n])

    share(tree, (), min(total, add(tree, ())))
    return given


def whole_total(tree: Node, supply: dict[tuple[str, ...], float], epochs: int) -> float:
    """The fewest tokens at which a mixture takes every document: the most plentiful leaf once, others more often.

    Budgets only grow with the total, so it is found by halving.  Leaves without weight give nothing.
    """
    low, high = float(sum(supply.values())), float(epochs * sum(supply.values()))
    capacity = {path: tokens * epochs for path, tokens in supply.items()}
    most = budgets(tree, capacity, high)
    supply = {path: tokens for path, tokens in supply.items() if most.get(path)}
    while high - low > 1e-9 * high:
        middle = (low + high) / 2
        given = budgets(tree, capacity, middle)
        low, high = (low, middle) if all(given.get(path, 0) >= tokens for path, tokens in supply.items()) else (middle, high)
    return high


def leaf_of(tree: Node, levels: list[Column]) -> Column:
    """A row's leaf as an array of names, with ``other`` for values that the tree doesn't name.

    Every branch of the tree has the same names at the same level.
    """
    names, node = [], tree
    for level in levels:
        names.append(F.when(level.isin(list(node.children)), level).otherwise(OTHER))
        node = next(iter(node.children.values()))
    return F.array(*names)


def mix(docs: DataFrame, tree: Node, levels: list[Column], share: float | None = 1.0, epochs: int = 4, seed: int = SEED,
        tokens: Column | None = None) -> DataFrame:
    """``docs`` with a row for every time that a document is taken, counted in ``epoch`` from 1.

    The mixture has ``share`` times the tokens of ``docs`` if no leaf is asked for more than ``epochs``
    passes over it; without ``share`` it has as many as it takes to leave no document out.  Each epoch of a
    leaf has its own seeded order.  A leaf gives all its documents as often as its budget allows, then a
    prefix of the next epoch that ends where the budget does.
    ``tokens`` defaults to a token for every four bytes of ``text``, rounded up; a null text has none.
    Repeated rows stand at the same place of the order and are taken together.  Only sums by leaf reach
    the driver.
    """
    columns = [c for c in docs.columns if c != "epoch"]
    if tokens is None:
        tokens = F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4)
    leaf = leaf_of(tree, levels).alias("__leaf")
    sizes = stored(docs.select(leaf, "doc_id", tokens.cast("bigint").alias("tokens")), "mixing-sizes")
    supply = {tuple(r[0]): r[1] for r in sizes.groupBy("__leaf").agg(F.sum("tokens")).collect()}
    total = whole_total(tree, supply, epochs) if share is None else share * sum(supply.values())
    given = budgets(tree, {k: v * epochs for k, v in supply.items()}, total)
    plan = []
    for path, tokens_there in supply.items():
        full = min(epochs, int(given.get(path, 0) // tokens_there)) if tokens_there else 1
        plan.append((list(path), full, float(given.get(path, 0) - full * tokens_there)))
    plan = docs.sparkSession.createDataFrame(plan, "__leaf array<string>, __full int, __rest double")

    place = F.xxhash64(F.lit(seed), "__full", "doc_id")
    piece = F.shiftrightunsigned(place, 52).cast("int")  # the first 12 bits: one of SLICES
    ordered = (sizes.join(F.broadcast(plan), "__leaf").where(F.col("__rest") > 0)
               .select("__leaf", "__rest", "tokens", piece.alias("piece"), place.alias("place")))
    pieces = ordered.groupBy("__leaf", "piece", "__rest").agg(F.sum("tokens").alias("tokens"))
    upto = F.sum("tokens").over(Window.partitionBy("__leaf").orderBy("piece"))  # SLICES rows a leaf at most
    edge = (pieces.select("__leaf", "piece", (F.col("__rest") - upto + F.col("tokens")).alias("left"), "tokens")
            .where((F.col("left") >= 0) & (F.col("left") < F.col("tokens"))))
    inside = F.sum("tokens").over(Window.partitionBy("__leaf").orderBy("place").rangeBetween(Window.unboundedPreceding, 0))
    last = (ordered.join(F.broadcast(edge.select("__leaf", "piece", "left")), ["__leaf", "piece"])
            .select("__leaf", "piece", "left", "place", inside.alias("used"))
            .groupBy("__leaf", "piece").agg(F.max(F.when(F.col("used") <= F.col("left"), F.col("place"))).alias("__last")))
    cuts = plan.join(last.withColumnRenamed("piece", "__piece"), "__leaf", "left")
    # without an edge the rest is nothing; the last place is null where the edge's first document is too long
    in_prefix = F.coalesce((piece < F.col("__piece")) | ((piece == F.col("__piece")) & (place <= F.col("__last"))), F.lit(False))
    taken = docs.select(*columns, leaf).join(F.broadcast(cuts), "__leaf").withColumn(
        "__times", F.col("__full") + in_prefix.cast("int")).where(F.col("__times") > 0)
    return taken.select(*columns, F.explode(F.sequence(F.lit(1), "__times")).alias("epoch"))


def document_levels() -> list[Column]:
    """Domain (by length), language and source of a document."""
    long_form = F.coalesce(F.octet_length("text"), F.lit(0)) >= LONG_FORM_BYTES
    return [F.when(long_form, "long_form").otherwise("short_form"), F.col("lang"), F.col("source")]


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a training mixture with the weights of ``TREE``, repeated where a source is scarce."""
    docs = read(spark, data_dir, "documents")
    return mix(docs, TREE, document_levels()).select("doc_id", "lang", "source", "epoch")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixture with the weights of ``TREE`` that leaves no document out: scarce leaves are repeated."""
    return mix(docs, TREE, document_levels(), share=None).select(docs.columns)
