"""Secrets in texts: fixed rules, and random-looking strings told apart by two character Markov models.

One model holds how characters follow each other in random strings, the other how they do in ordinary words, numbers and
identifiers. Both are counted from labelled strings. A long run of key characters whose log-likelihood under the first
is well above that under the second is reported as ``random``. Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed, with the pattern and the least length of a group.
RULES = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Runs of characters that keys are made of.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
SYMBOLS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
#: Log-likelihood ratio of a whole string, in nats, from which it counts as random; about 1 : 160,000.
LEAST_RATIO = 12.0
#: How many pairs the prior expectation of a character's successors counts for.
SMOOTHING = 20.0
#: Values that gather in one array before they join the others, and pairs of characters read from one piece of a string.
BLOCK, PIECE = 256, 48
#: Texts that labelled strings are taken from.
TRAIN_TEXTS = 20_000


def _given(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is computed once, however often the result names it."""
    return F.transform(F.array(value), result)[0]


def _running(rows: Column, zero: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """An array with one value of type ``kind`` for each row, made while a state runs along the array.

    ``step`` turns state and row into the next state and the value. Values gather in blocks first, because appending to an
    array copies it: so a million rows cost little more than a million steps.
    """
    def state(at: Column, values: Column) -> Column:
        return F.struct(at.alias("at"), values.alias("values"))

    def one(held: Column, row: Column) -> Column:
        at, value = step(held["at"], row)
        return state(at, F.concat(held["values"], F.array(value)))

    def every(rows: Column) -> Column:
        def block(held: Column, start: Column) -> Column:
            inner = F.aggregate(F.slice(rows, start, BLOCK), state(held["at"], F.array().cast(f"array<{kind}>")), one)
            return _given(inner, lambda part: state(part["at"], F.concat(held["values"], F.array(part["values"]))))

        starts = F.when(F.size(rows) > 0, F.sequence(F.lit(1), F.size(rows), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
        return F.flatten(F.aggregate(starts, state(zero, F.array().cast(f"array<array<{kind}>>")), block, lambda held: held["values"]))

    return _given(rows, every)


def spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """Array of (start, end, kind, found) of the pattern's matches, leftmost first and without overlap.

    Positions are code points. Matches whose ``group`` is shorter than ``least`` are left out.
    """
    found, inner = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    between = F.when(F.size(found) > 0, F.split(text, pattern, -1)).otherwise(F.array().cast("array<string>"))
    rows = F.arrays_zip(found.alias("found"), F.transform(inner, F.length).alias("inner"),
                        F.slice(F.transform(between, F.length), 1, F.greatest(F.size(found), F.lit(0))).alias("gap"))

    def step(at: Column, row: Column) -> tuple[Column, Column]:
        end = at + row["gap"] + F.length(row["found"])
        return end, F.struct((at + row["gap"]).alias("start"), end.alias("end"), F.lit(kind).alias("kind"), row["found"].alias("found"),
                             row["inner"].alias("inner"))

    every = _running(rows, F.lit(0), step, "struct<start:int,end:int,kind:string,found:string,inner:int>")
    return F.transform(F.filter(every, lambda s: s["inner"] >= least),
                       lambda s: F.struct(*(s[c].alias(c) for c in ("start", "end", "kind", "found"))))


def _clear(runs: Column, others: Column) -> Column:
    """The runs that overlap none of the others; both are arrays of spans.

    Read in order of their starts, a run is clear if all others before it have ended, and the next one starts behind it.
    """
    listed = lambda spans_, own: F.transform(spans_, lambda s: F.struct(
        s["start"].alias("start"), F.lit(own).alias("own"), s["end"].alias("end"), s["kind"].alias("kind"), s["found"].alias("found")))

    def marked(both: Column) -> Column:
        ended = _running(both, F.lit(-1), lambda at, s: (
            F.when(s["own"], at).otherwise(F.greatest(at, s["end"])), s["start"] >= at), "boolean")
        free = _running(F.reverse(both), F.lit((1 << 31) - 1), lambda at, s: (
            F.when(s["own"], at).otherwise(s["start"]), s["end"] <= at), "boolean")
        kept = F.filter(F.arrays_zip(both.alias("span"), ended.alias("ended"), F.reverse(free).alias("free")),
                        lambda s: s["span"]["own"] & s["ended"] & s["free"])
        return F.transform(kept, lambda s: F.struct(*(s["span"][c].alias(c) for c in ("start", "end", "kind", "found"))))

    both = F.array_sort(F.concat(listed(runs, True), listed(others, False)))
    return F.when((F.size(runs) == 0) | (F.size(others) == 0), runs).otherwise(_given(both, marked))


def _pairs(word: Column) -> Column:
    """Numbers of the pairs of neighbouring characters in a string of SYMBOLS, in arrays of up to PIECE pairs.

    Counting to a character takes as many steps as there are before it, so the string is first cut into short pieces,
    each with the character that follows it.
    """
    pieces = F.regexp_extract_all(word, F.lit("(?=(.{2,%d})).{1,%d}" % (PIECE + 1, PIECE)), F.lit(1))
    place = lambda piece, i: F.instr(F.lit(SYMBOLS), F.substring(piece, i, F.lit(1)))
    return F.transform(pieces, lambda piece: F.transform(F.sequence(F.lit(1), F.length(piece) - 1), lambda i: (
        place(piece, i) - 1) * len(SYMBOLS) + place(piece, i + 1)))


def fit(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of characters, from strings (string, is_random).

    Reads each distinct string once. A pair is smoothed towards how common its second character is, and that towards all
    being equally common, so without samples nothing is told apart. Strings of one character and nulls are ignored.
    """
    known = strings.where("length(string) > 1 and is_random is not null").distinct()
    seen = known.select("is_random", F.explode(F.flatten(_pairs(F.col("string")))).alias("pair")).groupBy("is_random", "pair").count()
    n = len(SYMBOLS)
    counts = {True: np.zeros((n, n)), False: np.zeros((n, n))}
    for row in seen.collect():
        counts[row["is_random"]][divmod(row["pair"] - 1, n)] = row["count"]
    chance = {}
    for kind, pairs in counts.items():
        single = (pairs.sum(axis=0) + 1) / (pairs.sum() + n)
        chance[kind] = (pairs + SMOOTHING * single) / (pairs.sum(axis=1, keepdims=True) + SMOOTHING)
    return (np.log(chance[True]) - np.log(chance[False])).ravel().tolist()


def _secret_parts(text: Column, kind: str) -> Column:
    """The rule's spans without what only announces the secret, such as the name that it is assigned to."""
    pattern, group, least = RULES[kind]

    def part(span: Column) -> Column:
        secret = F.regexp_extract(span["found"], pattern, group)
        return F.struct((span["end"] - F.length(secret)).alias("start"), span["end"].alias("end"), span["kind"].alias("kind"), secret.alias("found"))

    return F.transform(spans(text, pattern, kind, group, least), part)


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Strings (string, is_random) from up to about TRAIN_TEXTS documents, labelled by the rules.

    The secrets that a rule finds are random, of an assignment only its value; other runs of key characters are not.
    Values are split at dots, which the models don't know.
    """
    share = max(1, docs.count() // TRAIN_TEXTS)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)
    ruled = F.concat(*(_secret_parts(F.col("text"), kind) for kind in RULES))
    both = sample.select(ruled.alias("ruled"), spans(F.col("text"), CANDIDATE.replace("16", "8"), "random").alias("runs"))
    usual = _clear(F.col("runs"), F.col("ruled"))
    secrets = F.flatten(F.transform("ruled.found", lambda s: F.split(s, r"\.")))
    labelled = lambda strings, is_random: F.transform(strings, lambda s: F.struct(s.alias("string"), F.lit(is_random).alias("is_random")))
    return both.select(F.explode(F.concat(labelled(secrets, True), labelled(usual["found"], False))).alias("s")).select("s.*")


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """doc_id, base and added of every whole text: spans (start, end, kind, found) by the rules and by the models.

    Both are sorted by start, then kind. ``added`` has no span that overlaps one of ``base``. Null and empty texts have
    none; repeated rows are searched alike; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *(
        spans(text, pattern, kind, group, least).alias(kind) for kind, (pattern, group, least) in RULES.items()),
        spans(text, CANDIDATE, "random").alias("runs"))
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    ratio = lambda s: F.aggregate(_pairs(s["found"]), F.lit(0.0), lambda total, piece: F.aggregate(
        piece, total, lambda sum_, pair: sum_ + F.element_at(table, pair)))
    base = F.array_sort(F.concat(*RULES), _in_order)
    return found.select("doc_id", base.alias("base"), F.filter("runs", lambda s: ratio(s) >= LEAST_RATIO).alias("runs")).select(
        "doc_id", "base", _clear(F.col("runs"), F.col("base")).alias("added"))


def _in_order(a: Column, b: Column) -> Column:
    rank = lambda s: reduce(lambda case, k: case.when(s["kind"] == k[1], k[0]), enumerate(RULES), F).otherwise(len(RULES))
    return F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(rank(a) - rank(b))


def _listed(spans_: Column) -> Column:
    return F.array_join(F.transform(spans_, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def corpus_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of secrets in all documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_secrets(docs, fit(labelled_strings(docs)))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    every = F.array_sort(F.concat("base", "added"), _in_order)
    return found.select("doc_id", *map(count, RULES), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(every).alias("spans"))
