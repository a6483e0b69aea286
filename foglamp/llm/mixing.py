"""Mix documents of overlapping sources so that each source contributes its share of tokens.

Documents are summed up by membership pattern: the set of sources that they belong to. A minimum-cost flow routes the
patterns' tokens to the sources' quotas. Taking a pattern a second or third time costs more each time, so the mix repeats
as little as it can. Documents are then picked in a seeded order until their pattern's tokens are used up.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foglamp.sources.publish import written

MOST_REPEATS = 3
#: Documents of a pattern that are weighed one by one to end close to its tokens; the others go in whole ranges.
FINE_DOCS = 4000


def share_targets(sizes: dict, weights: dict, total: int) -> dict:
    """Tokens for each source: ``total`` by weight, at most MOST_REPEATS times its size, the excess shared out again."""
    targets, open_, left = {}, set(sizes), Fraction(total)
    while open_:
        weight = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] > MOST_REPEATS * sizes[s] * weight}
        if not full:
            return {k: float(v) for k, v in (targets | {s: left * weights[s] / weight for s in open_}).items()}
        targets |= {s: Fraction(MOST_REPEATS * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return {k: float(v) for k, v in targets.items()}


def cheapest_flow(patterns: list[tuple[tuple, int]], quotas: dict) -> list[int]:
    """Tokens that each pattern (its sources, its tokens) sends to the quotas, as cheaply as possible.

    Finds augmenting paths of least cost. The k-th time that a pattern's tokens are used costs k, so a path leaves the
    pattern with the fewest uses so far. A path may take tokens back from one source and give them to another.
    """
    sent = [dict.fromkeys(sources, 0) for sources, _ in patterns]
    used = [0] * len(patterns)
    left = {s: round(q) for s, q in quotas.items()}
    members: dict = {}
    for i, (sources, _) in enumerate(patterns):
        for s in sources:
            members.setdefault(s, []).append(i)
    for goal in quotas:
        while left[goal] > 0:
            # Backwards from the source in need: a pattern that can send to it, or one that could if another stepped in.
            via, best, queue = {goal: None}, None, [goal]
            for s in queue:
                for i in members.get(s, ()):
                    room = patterns[i][1] * MOST_REPEATS - used[i]
                    if room > 0 and (best is None or used[i] // patterns[i][1] < best[0]):
                        best = (used[i] // patterns[i][1], i, s)
                    for other, amount in sent[i].items():
                        if amount > 0 and other not in via:
                            via[other] = (i, s)
                            queue.append(other)
            if best is None:
                break
            uses, i, s = best
            amount, path = min(left[goal], (uses + 1) * patterns[i][1] - used[i]), []
            step = s
            while via[step]:
                j, towards = via[step]
                path.append((j, step, towards))
                amount = min(amount, sent[j][step])
                step = towards
            used[i] += amount
            sent[i][s] += amount
            for j, source, towards in path:
                sent[j][source] -= amount
                sent[j][towards] += amount
            left[goal] -= amount
    return used


def _picked(group: pd.DataFrame) -> pd.DataFrame:
    """In seeded order, every document that still fits, and one more if that ends closer to the tokens wanted."""
    group = group.sort_values("draw").reset_index(drop=True)
    left, extra = float(group["wanted"].iloc[0]), []
    for size in group["size"]:
        extra.append(int(size <= left))
        left -= size * extra[-1]
    off, k = min(((abs(left - size), k) for k, size in enumerate(group["size"]) if not extra[k]), default=(left, 0))
    if off < left:
        extra[k] = 1
    return group.assign(extra=extra)[["pattern", "draw", "extra"]]


def mix(docs: DataFrame, sources: Column, size: Column, targets: Callable[[dict], dict], seed: int = 0) -> DataFrame:
    """How often to take each document so that every source gets near its target.

    ``sources`` is the array of sources that a document belongs to, ``size`` its tokens; ``targets`` turns the sources'
    sizes into the tokens wanted of each. Returns a row per document: doc_id, sources, size, repeats (0 to MOST_REPEATS).
    A null source is a source of its own; a null or empty array belongs to none and is never taken. Documents without tokens
    are taken once, as they cost nothing. Reruns give the same mix. The driver sees one row per membership pattern.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(1 << 40))
    rows = written(docs.select("doc_id", F.array_sort(F.array_distinct(F.coalesce(sources, F.array().cast("array<string>")))).alias("sources"),
                               F.coalesce(size, F.lit(0)).cast("long").alias("size")).withColumn("draw", draw))
    spark = docs.sparkSession
    totals = rows.groupBy("sources").agg(F.sum("size").alias("tokens"), F.count("*").alias("docs")).orderBy("sources").collect()
    known = [(tuple(r["sources"]), r["tokens"]) for r in totals]
    sizes: dict = {}
    for members, tokens in known:
        for s in members:
            sizes[s] = sizes.get(s, 0) + tokens
    used = cheapest_flow([(m, t) for m, t in known if t > 0], targets(sizes))
    flow = dict(zip([m for m, t in known if t > 0], used))
    plan = spark.createDataFrame(
        [(list(m), k, flow.get(m, 0) // max(t, 1), float(flow.get(m, 0) % max(t, 1)), max(1, r["docs"] // FINE_DOCS))
         for k, ((m, t), r) in enumerate(zip(known, totals))],
        "sources array<string>, pattern int, whole long, wanted double, ranges long")
    placed = rows.join(plan, "sources").withColumn("part", F.floor(F.col("draw") / (1 << 40) * F.col("ranges")))
    # Whole ranges of the seeded order are taken up to the one in which the tokens wanted run out.
    before = F.sum("tokens").over(Window.partitionBy("pattern").orderBy("part")) - F.col("tokens")
    ranges = placed.groupBy("pattern", "part").agg(F.sum("size").alias("tokens"), F.first("wanted").alias("wanted")).withColumn(
        "left", F.col("wanted") - before).select("pattern", "part", "left", (F.col("left") >= F.col("tokens")).alias("full"))
    state = placed.join(written(ranges), ["pattern", "part"])
    fine = ~F.col("full") & (F.col("left") > 0)
    last = state.where(fine).groupBy("pattern", "draw").agg(F.sum("size").alias("size"), F.first("left").alias("wanted"))
    chosen = written(last.groupBy("pattern").applyInPandas(_picked, "pattern int, draw long, extra int"))
    extra = F.when(F.col("full"), 1).when(fine, F.coalesce("extra", F.lit(0))).otherwise(0)
    repeats = F.when(F.size("sources") == 0, 0).when(F.col("size") == 0, 1).otherwise(F.col("whole") + extra)
    return state.join(chosen, ["pattern", "draw"], "left").select("doc_id", "sources", "size", repeats.cast("int").alias("repeats"))


def cycled_weights(sizes: dict) -> dict:
    """Targets for all tokens together, with weights 1, 2, 3, 1, ... over the sources in code point order, null last."""
    ranked = sorted(sizes, key=lambda s: (s is None, s or ""))
    return share_targets(sizes, {s: k % 3 + 1 for k, s in enumerate(ranked)}, sum(sizes.values()))


def words(text: Column) -> Column:
    """Number of runs of characters other than space and U+0009 to U+000D."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all documents takes, with its source's size and target."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    table: list[tuple] = []

    def targets(sizes: dict) -> dict:
        wanted = cycled_weights(sizes)
        table.extend((s, sizes[s], wanted[s]) for s in sizes)
        return wanted

    mixed = mix(docs, F.array("source"), words(F.col("text")), targets)
    by_source = spark.createDataFrame(table, "source string, source_size long, target double")
    return mixed.join(by_source, F.col("sources")[0].eqNullSafe(F.col("source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"))
