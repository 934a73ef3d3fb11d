"""Member-to-member navigation: access-log parsing, transition counts, rankings.

An access-log line is ``access_time|user_id|session_id|Src(Hanja)/Dst(Hanja)``:
a visitor moved from the left member's page to the right one.  Counting the
pairs gives a weighted directed graph whose heaviest out-edges are each
member's related members.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legiscope.functions import (blank_to_null, integral_value, is_pair, pair_source,
                                 pair_target, parse_log_time, remove_quotes, strip_space)
from legiscope.session import shuffle_partitions

REJECT_TOO_FEW_FIELDS = "too_few_fields"
REJECT_BAD_TIME = "bad_time"
REJECT_BAD_PAIR = "bad_pair"

PARSED_COLUMNS = ["log_file", "access_time", "user_id", "session_id", "src", "dst"]


def _field(fields: Column, i: int) -> Column:
    return strip_space(F.get(fields, i))


def parse_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse raw lines into typed fields plus a ``reject_reason``.

    Quotes are removed and each field trimmed (CR included); fields after the
    fourth are ignored.  ``reject_reason`` is NULL for a valid line, else the
    first failing check: too few fields, a bad time, or a pair without text on
    both sides of its '/'.  Works the same on a batch or a streaming frame.
    """
    fields = F.split(remove_quotes(F.col(line_col)), r"\|", -1)
    pair = _field(fields, 3)
    access_time = parse_log_time(_field(fields, 0))
    reason = (F.when(F.size(fields) < 4, F.lit(REJECT_TOO_FEW_FIELDS))
              .when(access_time.isNull(), F.lit(REJECT_BAD_TIME))
              .when(~is_pair(pair), F.lit(REJECT_BAD_PAIR)))
    return lines.select(
        "*",
        access_time.alias("access_time"),
        blank_to_null(_field(fields, 1)).alias("user_id"),
        blank_to_null(_field(fields, 2)).alias("session_id"),
        pair_source(pair).alias("src"),
        pair_target(pair).alias("dst"),
        reason.alias("reject_reason"),
    )


def valid_transitions(parsed: DataFrame) -> DataFrame:
    """Valid lines of :func:`parse_access_log` as transition records."""
    return parsed.where(F.col("reject_reason").isNull()).select(*PARSED_COLUMNS)


def rejected_lines(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    """Invalid lines of :func:`parse_access_log` with their reason."""
    return (parsed.where(F.col("reject_reason").isNotNull())
            .select("log_file", F.col(line_col).alias("line"), "reject_reason"))


def fold_labels(transitions: DataFrame, columns=("src", "dst")) -> DataFrame:
    """Member labels in Unicode NFC, so a name written with a compatibility
    ideograph (U+F9C7) and with its canonical form (U+5289) is one member.

    Labels repeat across lines, so only the distinct labels go through the
    vectorised UDF; the folded form is joined back on the label.
    """
    from legiscope.operators.members import nfc
    labels = None
    for c in columns:
        part = transitions.select(F.col(c).alias("label"))
        labels = part if labels is None else labels.union(part)
    forms = labels.distinct().select("label", nfc("label").alias("folded"))
    out = transitions
    for c in columns:
        f = forms.select(F.col("label").alias(c), F.col("folded").alias(f"_{c}_nfc"))
        out = out.join(f, c, "left").withColumn(c, F.col(f"_{c}_nfc")).drop(f"_{c}_nfc")
    return out


def transition_counts(transitions: DataFrame) -> DataFrame:
    """Number of transitions per ordered ``(src, dst)``; repeats and self-pairs count.

    A partial aggregate runs before the shuffle, so a hot source member
    reaches the exchange as one row per partition and pair.
    """
    return transitions.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("cnt"))


def counts_and_rejects(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    """Pair counts and rejected lines from one pass over the log.

    One aggregate is keyed by ``(src, dst)`` for valid lines and by
    ``(log_file, line)`` plus the reason for rejected ones, so the log is
    scanned and parsed once for both results.  Its output is small (one row
    per pair and per distinct bad line); split it with
    :func:`counts_of` and :func:`rejects_of`.
    """
    valid = F.col("reject_reason").isNull()
    return (parsed.select(
        "reject_reason",
        F.when(valid, F.col("src")).otherwise(F.col("log_file")).alias("k1"),
        F.when(valid, F.col("dst")).otherwise(F.col(line_col)).alias("k2"))
        .groupBy("reject_reason", "k1", "k2").agg(F.count(F.lit(1)).alias("n")))


def counts_of(combined: DataFrame) -> DataFrame:
    return (combined.where(F.col("reject_reason").isNull())
            .select(F.col("k1").alias("src"), F.col("k2").alias("dst"), F.col("n").alias("cnt")))


def rejects_of(combined: DataFrame, chunk: int = 65_536) -> DataFrame:
    """Rejected lines, each repeated as often as it occurred.

    Copies are made ``chunk`` at a time, so those of one line spread over tasks.
    """
    start = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1, F.lit(chunk).cast("bigint")))
    chunks = (combined.where(F.col("reject_reason").isNotNull())
              .select(F.col("k1").alias("log_file"), F.col("k2").alias("line"), "reject_reason", "n",
                      start.alias("start"))
              .repartition("log_file", "line", "start"))
    copies = F.least(F.lit(chunk), F.col("n") - F.col("start")).cast("int")
    return (chunks.withColumn("_one", F.explode(F.array_repeat(F.lit(1), copies)))
            .select("log_file", "line", "reject_reason"))


def top_pairs(counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` pairs with the highest count, ties by ``src`` then ``dst``.

    ``orderBy().limit()`` plans as a per-partition top-k
    (``TakeOrderedAndProject``); the rank is attached to those ``k`` rows only.
    """
    top = counts.orderBy(F.desc("cnt"), "src", "dst").limit(k)
    ranked = top.agg(F.sort_array(F.collect_list(
        F.struct((-F.col("cnt")).alias("neg"), "src", "dst", "cnt"))).alias("rows"))
    return (ranked.select(F.posexplode("rows").alias("pos", "row"))
            .select("row.src", "row.dst", "row.cnt", (F.col("pos") + 1).cast("int").alias("rnk")))


def top_next(counts: DataFrame, k: int = 5) -> DataFrame:
    """Each source member's ``k`` most frequent next members, ties by ``dst``.

    The rank filter is planned as a ``WindowGroupLimit`` that trims every
    partition to ``k`` rows per source before and after the shuffle.
    """
    w = Window.partitionBy("src").orderBy(F.desc("cnt"), "dst")
    return (counts.withColumn("rnk", F.row_number().over(w))
            .where(F.col("rnk") <= k)
            .select("src", "dst", "cnt", F.col("rnk").cast("int").alias("rnk")))


def top_next_for(counts: DataFrame, member: str | DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent next members after one member.

    ``member`` is a label, or a one-column frame (column ``src``) computed by
    Spark, for example the busiest source member.
    """
    if isinstance(member, str):
        chosen = counts.where(F.col("src") == F.lit(member))
    else:
        chosen = counts.join(member.select("src").distinct(), "src", "left_semi")
    return top_next(chosen, k)


def best_of_sets(sets: pd.DataFrame, counts: pd.DataFrame, k: int, cells: int = 1_000_000) -> pd.DataFrame:
    """For each set of members, the ``k`` others with the most moves from it, ties by name.

    Scores are tables of sets by next members, with about ``cells`` entries at a time.
    """
    src, sources = pd.factorize(counts["src"].to_numpy(object))
    dst, names = pd.factorize(counts["dst"].to_numpy(object), sort=True)
    order = np.argsort(src, kind="stable")
    dst, cnt, width = dst[order], counts["cnt"].to_numpy()[order], len(names)
    starts = np.searchsorted(src[order], np.arange(len(sources) + 1))
    seen = sets["seen"].reset_index(drop=True).explode()
    owner, members = seen.index.to_numpy(), seen.to_numpy()
    code, own = pd.Index(sources).get_indexer(members), pd.Index(names).get_indexer(members)
    moves = np.where(code < 0, 0, starts[code + 1] - starts[code])
    bounds = np.searchsorted(owner, np.arange(len(sets) + 1))
    before = np.concatenate(([0], np.cumsum(moves)))
    ids, found, first = sets["set_id"].to_numpy(object), [], 0
    while first < len(sets) and width:
        last = int(np.searchsorted(before[bounds], before[bounds[first]] + cells, "right")) - 1
        last = max(first + 1, min(last, first + cells // width))
        part = slice(bounds[first], bounds[last])
        row, n = owner[part] - first, moves[part]
        at = np.arange(n.sum()) + np.repeat(starts[code[part]] - (before[part] - before[bounds[first]]), n)
        scores = np.bincount(np.repeat(row, n) * width + dst[at], cnt[at], (last - first) * width)
        scores = scores.astype(np.int64).reshape(-1, width)
        known = own[part] >= 0
        scores[row[known], own[part][known]] = 0
        # One number that orders by score, then by name.
        ranks = scores * width + np.arange(width)[::-1]
        best = np.argpartition(ranks, max(0, width - k), axis=1)[:, -k:]
        kept = np.take_along_axis(scores, best, axis=1)
        i, j = np.nonzero(kept)
        found.append((ids[first + i], names[best[i, j]], kept[i, j]))
        first = last
    columns = ["set_id", "member_name", "score"]
    return pd.DataFrame({c: np.concatenate(v) for c, v in zip(columns, zip(*found))}, columns=columns)


def best_next_of_sets(sets: DataFrame, counts: DataFrame, k: int = 5, sets_at_once: int = 65_536,
                      counts_at_once: int = 524_288) -> DataFrame:
    """``(set_id, member_name, score, rnk)``: the ``k`` members most often opened next from a set of members.

    ``sets`` has ``set_id`` and ``seen``, an array of members, who are not
    suggested themselves.  A member scores the sum of its ``counts`` over the
    set.  A task meets one part of the sets with the counts of some next
    members and returns ``k`` candidates a set: the pairs of sets and next
    members, far more than either, never leave it.
    """
    parts = max(1, -(-sets.count() // sets_at_once))
    slices = max(1, -(-counts.count() // counts_at_once))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    left = sets.select("set_id", "seen", dealt("set_id", parts).alias("part"), every(slices).alias("slice"))
    right = counts.select("src", "dst", "cnt", every(parts).alias("part"), dealt("dst", slices).alias("slice"))
    near = left.groupBy("part", "slice").cogroup(right.groupBy("part", "slice")).applyInPandas(
        lambda a, b: best_of_sets(a, b, k), "set_id string, member_name string, score bigint")
    order = Window.partitionBy("set_id").orderBy(F.desc("score"), "member_name")
    return near.withColumn("rnk", F.row_number().over(order)).where(F.col("rnk") <= k)


def busiest_source(transitions: DataFrame) -> DataFrame:
    """One row: the source member with the most transitions (ties by label)."""
    return (transitions.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "src").limit(1).select("src"))


def parse_stored_counts(stored: DataFrame) -> DataFrame:
    """Stored totals written as text: ``name`` = ``src/dst``, ``count`` as text.

    Adds ``src``, ``dst``, ``cnt`` (BIGINT) and ``reject_reason``: 'bad_name'
    without text on both sides of '/', 'bad_count' when the trimmed count is
    not an integral decimal ('3' and '3.0' pass; '', '2.5' and words fail).
    """
    count_text = strip_space(F.col("count"))
    cnt = integral_value(count_text)
    reason = (F.when(~F.coalesce(is_pair(F.col("name")), F.lit(False)), F.lit("bad_name"))
              .when(cnt.isNull(), F.lit("bad_count")))
    return stored.select("name", "count",
                         pair_source("name").alias("src"), pair_target("name").alias("dst"),
                         cnt.alias("cnt"), reason.alias("reject_reason"))


def stored_totals(parsed_stored: DataFrame) -> DataFrame:
    """Valid stored rows summed per pair: a pair stored twice adds up."""
    return (parsed_stored.where(F.col("reject_reason").isNull())
            .groupBy("src", "dst").agg(F.sum("cnt").cast("bigint").alias("cnt")))


def stored_rejects(parsed_stored: DataFrame) -> DataFrame:
    return (parsed_stored.where(F.col("reject_reason").isNotNull())
            .select("name", "count", "reject_reason"))


def merge_counts(stored: DataFrame, delta: DataFrame, admit_new: bool = True) -> DataFrame:
    """Add new counts to stored totals.

    ``admit_new=False`` keeps only pairs already stored, as the original
    merge did; new pairs are then lost.  Both inputs have one row per pair.
    """
    how = "full" if admit_new else "left"
    s, d = stored.alias("s"), delta.alias("d")
    joined = s.join(d, (F.col("s.src") == F.col("d.src")) & (F.col("s.dst") == F.col("d.dst")), how)
    return joined.select(
        F.coalesce("s.src", "d.src").alias("src"),
        F.coalesce("s.dst", "d.dst").alias("dst"),
        (F.coalesce("s.cnt", F.lit(0)) + F.coalesce("d.cnt", F.lit(0))).cast("bigint").alias("cnt"),
    )


def pagerank(counts: DataFrame, damping: float = 0.85, tol: float = 1e-7,
             max_iter: int = 500, check_every: int = 5) -> DataFrame:
    """PageRank over the weighted transition graph (self-pairs included).

    rank(v) = (1-d)/N + d * (sum_a rank(a) * w(a,v)/out(a) + sum_sinks rank(s)/N).
    What sinks give back is the same for every node, so it only scales the
    solution: the steps leave it out and the ranks are scaled to sum to one
    at the end.  A step is one join of ranks to edges and one sum by
    target.  Edges are partitioned by source once and kept; every
    ``check_every`` steps the ranks are checkpointed to the shared folder
    (cutting the lineage) and compared with the previous checkpoint, and the
    loop stops once the largest relative change is below ``tol``.
    """
    spark = counts.sparkSession
    # Read several times below: computed once and kept in the shared folder.
    edges = counts.select("src", "dst", F.col("cnt").cast("double").alias("w")).checkpoint()
    # Every step reuses one fixed partitioning: sized by the edge count (one
    # partition per ~250k edges, at least one per core), capped by the
    # session's shuffle partitions.
    cores = spark.sparkContext.defaultParallelism
    cap = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(cap, max(cores, -(-edges.count() // 250_000))))
    with shuffle_partitions(spark, parts):
        out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
        nodes = edges.select("src").union(edges.select("dst")).distinct().checkpoint()
        n = nodes.count()
        if n == 0:
            return spark.createDataFrame([], "member string, rank double")
        # An edge without weight from each node to itself keeps nodes that nothing leads to.
        graph = (edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w") * damping).alias("p"))
                 .union(nodes.select("src", "src", F.lit(0.0)))
                 .repartition(parts, "src").persist())
        rank = checked = nodes.select("src", F.lit(1.0 / n).alias("rank"))
        for step in range(1, max_iter + 1):
            rank = (graph.join(rank, "src").groupBy(F.col("dst").alias("src"))
                    .agg((F.sum(F.col("rank") * F.col("p")) + (1.0 - damping) / n).alias("rank")))
            if step % check_every:
                continue
            rank = rank.checkpoint()
            change = (rank.alias("a").join(checked.alias("b"), "src")
                      .agg(F.max(F.abs(F.col("a.rank") - F.col("b.rank")) / F.col("a.rank"))).first()[0])
            checked = rank
            if change < tol:
                break
        else:
            raise RuntimeError(f"ranks still change by {change} after {max_iter} steps")
    graph.unpersist()
    total = rank.select(F.sum("rank")).scalar()
    return rank.select(F.col("src").alias("member"), (F.col("rank") / total).alias("rank"))
