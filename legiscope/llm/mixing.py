"""Mixing sources to target weights by fitting a word budget exactly.

Every source gets a word budget from its weight.  A budget is met with whole
documents: whole passes over the source first, then, for what remains, a
choice of documents whose sizes add up to it.  That choice is a subset-sum
problem, solved on counts: documents are counted by size, each size gives an
equal share of its documents, and a bounded-knapsack table over the sizes left
fills the last gap.  Which documents of a size are taken follows a seeded hash
of their ids and texts, so reruns agree however the table is split.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legiscope.llm.tables import free_name, numbered, written

# Documents of one size are ordered by hash within so many slices, never all in one task.
SLICES = 256


def word_count(text):
    """Runs of characters other than ASCII white space; 0 for a missing text."""
    # One space stands for each run of white space, so words are spaces + 1.
    trimmed = F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))
    spaces = F.length(trimmed) - F.length(F.translate(trimmed, " ", ""))
    return F.coalesce(F.when(trimmed == "", F.lit(0)).otherwise(spaces + 1), F.lit(0)).cast("long")


def content(docs: DataFrame, text_col: str):
    """Hashes of a row's text and of the whole row, which do not depend on where the row is stored."""
    # Maps have no hash of their own.
    whole = [F.to_json(F.struct(c)) if "map<" in kind else F.col(c) for c, kind in docs.dtypes]
    return F.struct(F.xxhash64(F.col(text_col)).alias("text"), F.xxhash64(*whole).alias("whole"))


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``source`` and ``source_size``.

    Sources in code-point order, the missing one last, take ``weights`` in
    turn and split ``share`` times all words by weight.  No target exceeds
    ``most`` times its source; what is cut off goes to the others by weight,
    until none exceeds it.  That fixed point is ``min(cap, level * weight)``:
    sources reach their caps in order of cap / weight, and the level is where
    the budget is spent.
    """
    # One row per source, already summed.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_turn = F.array(*[F.lit(float(w)) for w in weights])
    rows = sources.withColumn("weight", F.get(by_turn, (turn % len(weights)).cast("int")))
    rows = rows.withColumn("cap", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    up_to = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(up_to), F.lit(0.0))
    level = rows.withColumn("level", left / F.sum("weight").over(onward)).withColumn("place", F.row_number().over(order))
    level = level.withColumn("open", F.col("cap") > F.col("level") * F.col("weight"))
    # The first source that stays under its cap sets the level for all after it.
    settled = F.min(F.when(F.col("open"), F.struct("place", "level"))).over(every)
    return level.select("source", "source_size", F.least(
        "cap", F.coalesce(settled["level"] * F.col("weight"), F.col("cap"))).alias("target"))


def fill_budget(sizes: list[int], counts: list[int], budget: int, widest: int = 1 << 22) -> list[int]:
    """How many documents of each size to take so that their words come nearest to ``budget``.

    All but a last stretch of the budget is met by taking the same share of
    each size, rounded down.  What is left is narrowed with single documents,
    largest first, to at most ``widest`` words and closed by a bounded
    knapsack: bit w of a table is set if w words can be reached with the sizes
    seen so far.
    """
    total = sum(s * c for s, c in zip(sizes, counts))
    budget = min(budget, total)
    window = min(widest, 4 * max(sizes, default=0) + 1)
    taken = [c * max(0, budget - window) // total if total else 0 for c in counts]
    gap = budget - sum(s * t for s, t in zip(sizes, taken))
    order = sorted((i for i, s in enumerate(sizes) if s > 0), key=lambda i: -sizes[i])
    for i in order:
        more = min(counts[i] - taken[i], max(0, gap - window) // sizes[i])
        taken[i] += more
        gap -= more * sizes[i]
    tables, reach, full = [], 1, (1 << (gap + 1)) - 1
    for i in order:
        spare, part = min(counts[i] - taken[i], gap // sizes[i]), 1
        # Powers of two and a remainder make every count from 0 to spare.
        while spare > 0:
            n = min(part, spare)
            tables.append((i, n, reach))
            reach |= (reach << (n * sizes[i])) & full
            spare, part = spare - n, part * 2
        if reach >> gap & 1:
            break
    at = reach.bit_length() - 1
    for i, n, before in reversed(tables):
        if not before >> at & 1:
            at -= n * sizes[i]
            taken[i] += n
    return taken


def mixed_sizes(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                **settings) -> DataFrame:
    """What the mix takes of every document, one row per input row.

    Returns ``doc_id``, ``size`` in words, the ``source_size`` and ``target``
    of its source, and ``copies``: how often the mix takes the document.  See
    ``choose`` for the settings and the odd cases.
    """
    rows, row = numbered(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                     word_count(F.col(text_col)).alias("size"),
                                     content(docs, text_col).alias("content")), "mixing_rows")
    return choose(rows, row, **settings).drop(row)


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
        **settings) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with unchanged columns."""
    size, times, key = (free_name(docs, c) for c in ("mix_size", "mix_copy", "mix_content"))
    rows, row = numbered(docs.withColumns({size: word_count(F.col(text_col)), key: content(docs, text_col)}),
                         "mixing_rows")
    chosen = choose(rows.select(row, F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                F.col(size).alias("size"), F.col(key).alias("content")), row, **settings)
    taken = chosen.where("copies > 0").select(row, F.sequence(F.lit(1), "copies").alias(times))
    taken = rows.join(taken, row).withColumn(times, F.explode(times))
    return taken.select(*docs.columns)


def choose(rows: DataFrame, row: str, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
           most: float = 2.0, seed: int = 42) -> DataFrame:
    """Decide ``copies`` for rows with ``doc_id``, ``source``, ``size``, ``content`` and a row number.

    The mix holds ``share`` times all words; see ``source_targets`` for
    ``weights`` and ``most``.  A document without words costs nothing and is
    taken once.  A missing source is a source of its own; repeated rows are
    separate documents, and only they are told apart by row number.
    """
    rows = rows.withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "content.text"))
    rows = rows.withColumn("slice", F.pmod(F.shiftright("order", 40), F.lit(SLICES)).cast("int"))
    # One row per source, size and slice: what the counts below are made of.
    counted = written(rows.groupBy("source", "size", "slice").agg(F.count("*").alias("n")), "mixing_counts")
    sizes = counted.groupBy("source", "size").agg(F.sum("n").alias("n"))
    targets = source_targets(counted.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, share, most)
    targets = written(targets, "mixing_targets")

    def plan(group: pd.DataFrame) -> pd.DataFrame:
        size, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
        passes = int(target // size) if size else 0
        group = group.sort_values("size")
        taken = fill_budget(group["size"].tolist(), group["n"].tolist(), round(target - passes * size))
        return group.assign(passes=passes, taken=taken)[["source", "size", "passes", "taken"]]

    # A group holds one row per document size of a source, not its documents.
    plans = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    plans = written(plans.groupBy("source").applyInPandas(
        plan, "source string, size long, passes int, taken long"), "mixing_plans")
    # Slices are used up in order; only one slice of each size is split by rank.
    up_to = Window.partitionBy("source", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = counted.withColumn("before", F.coalesce(F.sum("n").over(up_to), F.lit(0)))
    slices = slices.alias("s").join(plans.alias("p"), F.expr("s.source <=> p.source and s.size = p.size")).select(
        "s.source", "s.size", "s.slice", "n", "passes",
        F.greatest(F.lit(0), F.least("n", F.col("taken") - F.col("before"))).alias("more"))
    chosen = rows.alias("r").join(slices.alias("s"), F.expr(
        "r.source <=> s.source and r.size = s.size and r.slice = s.slice")).select(
        row, "doc_id", "r.source", "r.size", "r.slice", "order", "content.whole", "n", "passes", "more")
    whole = chosen.where("more = 0 or more = n").withColumn("extra", (F.col("more") > 0).cast("int"))
    rank = F.row_number().over(Window.partitionBy("source", "size", "slice").orderBy("order", "whole", row))
    split = chosen.where("more > 0 and more < n").withColumn("extra", (rank <= F.col("more")).cast("int"))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("passes") + F.col("extra")).alias("copies")
    chosen = whole.unionByName(split).select(row, "doc_id", "source", "size", copies)
    return chosen.alias("c").join(targets.alias("t"), F.expr("c.source <=> t.source")).select(
        row, "doc_id", "size", "source_size", "target", "copies")
