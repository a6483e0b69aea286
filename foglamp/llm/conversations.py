"""Repairs the turn structure of conversations at the least cost.

A conversation should read: perhaps a system message, then user and assistant in turn, ending with the assistant. Rows
may be kept, given another role or deleted, and turns may be inserted. The cheapest edits are a shortest path, which the
Viterbi algorithm finds from the last row to the first: for every row, what the rest costs from each state.

A long conversation is cut into chunks that are worked on in parallel, although each depends on the next. A chunk starts
from speculative cost vectors, all that may follow it. Vectors that come to differ only by a constant go on as one, so few
are left after some rows. The results are stitched from the last chunk to the first; a fix-up pass reruns every chunk from
the costs that really follow it and traces the edits along them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foglamp.sources.publish import written

CHUNK_ROWS = 4096
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: States are: nothing yet, after a system message, after the user, after the assistant. In each, one role may go on.
NEXT = (2, 2, 3, 2)
INITIAL = {2: "u", 3: "a"}
#: Costs of inserting what is missing at the end.
END = (0, 2 * INSERT, INSERT, 0)


def _kept(code: str, state: int) -> int | None:
    """State after keeping a row, if the state allows it."""
    role = code.lower()
    if role == "s" and state == 0:
        return 1
    return NEXT[state] if role == INITIAL[NEXT[state]] else None


@lru_cache(maxsize=1 << 16)
def _before(code: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs of the states from a row on, given those after it: less the least of them, which comes second.

    ``code`` is the role's initial, in upper case if the text is truncated, or ``-`` if the row must go.
    """
    extra = TRUNCATED * code.isupper()
    costs = [DELETE + c for c in after]
    if code != "-":
        for state in range(4):
            kept = _kept(code, state)
            costs[state] = min(costs[state], REROLE + extra + after[NEXT[state]], *([] if kept is None else [extra + after[kept]]))
    # Turns may be inserted before the row; two in a row lead back to where they began.
    user, reply = min(costs[2], INSERT + costs[3]), min(costs[3], INSERT + costs[2])
    costs = [min(costs[0], INSERT + user), min(costs[1], INSERT + user), user, reply]
    return tuple(c - min(costs) for c in costs), min(costs)


@lru_cache(maxsize=1)
def vectors() -> dict[tuple[int, ...], int]:
    """Every cost vector that any rows can lead to, numbered; the first holds at the end of a conversation."""
    found, queue = {END: 0}, [END]
    for vector in queue:
        for code in "suoSUO-aA":
            new = _before(code, vector)[0]
            if new not in found:
                found[new] = len(found)
                queue.append(new)
    return found


def speculated(codes: str) -> tuple[list[int], list[int]]:
    """For every vector that may follow the rows: the number of the vector before them, and the costs to add to it."""
    runs = {vector: (0, [(number, 0)]) for vector, number in vectors().items()}
    for code in reversed(codes):
        merged: dict = {}
        for vector, (total, members) in runs.items():
            new, more = _before(code, vector)
            if new in merged:
                first, others = merged[new]
                merged[new] = first, others + [(k, offset + total + more - first) for k, offset in members]
            else:
                merged[new] = total + more, members
        runs = merged
    ends = sorted((k, vectors()[vector], total + offset) for vector, (total, members) in runs.items() for k, offset in members)
    return [e[1] for e in ends], [e[2] for e in ends]


def traced(codes: str, after: tuple[int, ...], state: int, last: bool) -> tuple[list[str], int]:
    """The cheapest edits of rows entered in ``state``, given the costs after them, and the state that they lead to.

    Of equally cheap edits, the alphabetically first are taken. Every row has the turns inserted before it, then its own
    edit: ``I`` or ``i`` inserts the user or the assistant, ``D`` deletes, ``K`` keeps, ``R`` or ``r`` makes it the user's or
    the assistant's. The last rows of a conversation have one more entry, for turns inserted after them.
    """
    steps = [(after, 0)]
    for code in reversed(codes):
        steps.append(_before(code, steps[-1][0]))
    steps.reverse()
    out = []
    for code, (costs, least), (following, _) in zip(codes, steps, steps[1:]):
        edits, extra = "", TRUNCATED * code.isupper()
        while True:
            kept = None if code == "-" else _kept(code, state)
            if costs[state] + least == DELETE + following[state]:
                edits += "D"
                break
            if costs[state] == INSERT + costs[NEXT[state]]:
                state = NEXT[state]
                edits += "I" if state == 2 else "i"
            elif kept is not None and costs[state] + least == extra + following[kept]:
                edits, state = edits + "K", kept
                break
            else:
                state = NEXT[state]
                edits += "R" if state == 2 else "r"
                break
        out.append(edits)
    if last:
        out.append({0: "", 1: "Ii", 2: "i", 3: ""}[state])
        state = 3
    return out, state


def _speculate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [speculated(codes) for codes in batch.column("codes").to_pylist()]
        yield pa.RecordBatch.from_arrays([*map(batch.column, ("conv_id", "chunk")), *(
            pa.array([f[k] for f in found], pa.list_(pa.int64())) for k in (0, 1))], ["conv_id", "chunk", "leads", "costs"])


def _stitch_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which vector follows each chunk, and what the conversation costs."""
    for batch in batches:
        out = []
        for chunks in batch.column("chunks").to_pylist():
            vector, cost, after = 0, 0, []
            for chunk in reversed(chunks):
                after.append(vector)
                cost += chunk["costs"][vector]
                vector = chunk["leads"][vector]
            out.append(([c["chunk"] for c in chunks], after[::-1], cost + list(vectors())[vector][0]))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *(pa.array([o[k] for o in out], t) for k, t in enumerate(
            (pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64())))], ["conv_id", "chunk", "after", "cost"])


def _trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of each chunk, and the state that they lead to, for every state in which it may be entered."""
    numbered = list(vectors())
    for batch in batches:
        edits, leads = [], []
        for codes, after, first, last in zip(*(batch.column(c).to_pylist() for c in ("codes", "after", "first", "last"))):
            ways = [traced(codes, numbered[after], state, last) for state in range(1 if first else 4)]
            edits.append([w[0] for w in ways])
            leads.append([w[1] for w in ways])
        yield pa.RecordBatch.from_arrays(
            [*map(batch.column, ("conv_id", "chunk", "places")), pa.array(edits, pa.list_(pa.list_(pa.string()))), pa.array(leads, pa.list_(pa.int64()))],
            ["conv_id", "chunk", "places", "edits", "leads"])


def ordered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and place of every row; places rise with conversation and turn, null turns first.

    Rows of the same turn keep the order in which they are read. Rows without conv_id belong to no conversation and are
    left out. A null role or text becomes a space. Other columns are ignored.
    """
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), filled("role"), filled("text"))
    return written(rows.withColumn("read", F.monotonically_increasing_id()).orderBy(
        "conv_id", F.col("turn").asc_nulls_first(), "read").drop("read").withColumn("place", F.monotonically_increasing_id()))


def with_faults(rows: DataFrame) -> DataFrame:
    """Adds fault to ordered turns: blank, duplicate (role and text occurred before), truncated (no final mark) or null."""
    message = ["conv_id", "role", F.sha2("text", 256).alias("digest")]
    first = rows.groupBy(*message).agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    visible = r"[^\x20\x09-\x0D]"
    fault = F.when(~F.col("text").rlike(visible), "blank").when(F.col("place") > F.col("first"), "duplicate").when(
        ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    return rows.withColumn("digest", F.sha2("text", 256)).join(first, ["conv_id", "role", "digest"], "left").select(
        *rows.columns, fault.alias("fault"))


def repair(rows: DataFrame, chunk_rows: int = CHUNK_ROWS) -> tuple[DataFrame, DataFrame]:
    """Cheapest repair of ordered turns with their faults: edits (conv_id, place, edits) and costs (conv_id, cost, illegal).

    Blank and duplicate rows are always deleted; a truncated row that stays costs extra. There is an entry for every row,
    as ``traced`` describes, and one without place for the end of each conversation. ``illegal`` counts neighbouring roles
    that may not follow each other. Chunks of ``chunk_rows`` rows at most bound the memory; the result is the same for any.
    """
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    letters = lambda field: F.array_join(F.transform("rows", lambda r: r[field]), "")
    chunks = written(rows.groupBy("conv_id", F.floor(F.col("place") / chunk_rows).alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct("place", code.alias("code"), known.alias("role")))).alias("rows")).select(
        "conv_id", "chunk", F.col("rows.place").alias("places"), letters("code").alias("codes"), letters("role").alias("roles")))
    runs = chunks.select("conv_id", "chunk", "codes").mapInArrow(_speculate, f"conv_id {_kind(rows)}, chunk long, leads array<long>, costs array<long>")
    by_chunk = lambda df, *columns: df.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("chunk", *columns))).alias("chunks"))
    stitched = written(by_chunk(runs, "leads", "costs").mapInArrow(
        _stitch_back, f"conv_id {_kind(rows)}, chunk array<long>, after array<long>, cost long"))
    after = stitched.select("conv_id", F.posexplode(F.arrays_zip("chunk", "after")).alias("number", "c"), F.size("chunk").alias("all")).select(
        "conv_id", "c.*", (F.col("number") == 0).alias("first"), (F.col("number") == F.col("all") - 1).alias("last"))
    ways = written(chunks.drop("roles").join(after, ["conv_id", "chunk"]).mapInArrow(
        _trace, f"conv_id {_kind(rows)}, chunk long, places array<long>, edits array<array<string>>, leads array<long>"))
    # From the first chunk on, the state that one ends in is the one that the next is entered in.
    entered = F.aggregate("chunks", F.array(F.lit(0).cast("long")), lambda states, c: F.concat(
        states, F.array(c["leads"][F.element_at(states, -1).cast("int")])))
    states = by_chunk(ways, "leads").select("conv_id", F.explode(F.arrays_zip(F.col("chunks.chunk").alias("chunk"), F.slice(
        entered, 1, F.size("chunks")).alias("state"))).alias("c")).select("conv_id", "c.*")
    edits = ways.join(states, ["conv_id", "chunk"]).select("conv_id", F.explode(F.arrays_zip(
        F.col("places").alias("place"), F.col("edits")[F.col("state").cast("int")].alias("edits"))).alias("e")).select("conv_id", "e.*")
    pairs = lambda roles: F.size(F.filter(F.transform(F.sequence(F.lit(1), F.length(roles)), lambda k: F.substring(roles, k, F.lit(2))),
                                          lambda pair: (F.length(pair) == 2) & ~pair.isin("su", "ua", "au")))
    ends = F.struct(F.substring("roles", 1, 1).alias("a"), F.substring("roles", -1, 1).alias("z"), pairs(F.col("roles")).alias("within")).alias("ends")
    met = F.array_join(F.transform("chunks", lambda c: F.concat(c["ends"]["a"], c["ends"]["z"])), "")
    # Ends of neighbouring chunks lie side by side at even places.
    between = F.size(F.filter(F.regexp_extract_all(F.expr("substring(met, 2, length(met) - 2)"), F.lit("(?s).."), F.lit(0)),
                              lambda pair: ~pair.isin("su", "ua", "au")))
    illegal = by_chunk(chunks, ends).select("conv_id", "chunks", met.alias("met")).select("conv_id", (between + F.aggregate(
        "chunks", F.lit(0), lambda total, c: total + c["ends"]["within"])).cast("long").alias("illegal"))
    return edits, stitched.select("conv_id", "cost").join(illegal, "conv_id")


def _kind(rows: DataFrame) -> str:
    return dict(rows.dtypes)["conv_id"]


def repaired_turns(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """conv_id, place, audit and messages (role, text) of every row after its edits; inserted turns have no text.

    The messages in the order of their places, nulls last, are the repaired conversation.
    """
    own = F.substring("edits", -1, 1)
    inserted = F.transform(F.split(F.regexp_replace("edits", "[^Ii]", ""), ""), lambda e: F.struct(
        F.when(e == "I", "user").when(e == "i", "assistant").alias("role"), F.lit("").alias("text")))
    role = F.when(own == "K", F.col("role")).when(own == "R", "user").when(own == "r", "assistant")
    messages = F.filter(F.concat(inserted, F.array(F.struct(role.alias("role"), F.col("text").alias("text")))), lambda m: m["role"].isNotNull())
    return edits.join(rows.select("place", "role", "text"), "place", "left").select(
        "conv_id", "place", F.upper("edits").alias("audit"), messages.alias("messages"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, which come one after another, so that none is ever held as a whole."""
    current, digest, audit, empty = None, None, [], True
    for batch in batches:
        done = []
        for conv, edits, lines in zip(*(c.to_pylist() for c in batch.columns)):
            if digest is None or conv != current:
                if digest is not None:
                    done.append((current, "".join(audit), digest.hexdigest()))
                current, digest, audit, empty = conv, hashlib.sha256(), [], True
            audit.append(edits)
            for line in lines:
                digest.update(("" if empty else "\n").encode() + line.encode())
                empty = False
        yield _digest_rows(done, batch.schema.field("conv_id").type)
    if digest is not None:
        yield _digest_rows([(current, "".join(audit), digest.hexdigest())], batch.schema.field("conv_id").type)


def _digest_rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((kind, pa.string(), pa.string()))],
                                      ["conv_id", "audit", "repaired_sha256"])


def repair_report(turns: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Faults and repair of every conversation with rows (conv_id, turn, role, text).

    Returns conv_id; gaps, the turns missing between the first and the last; numbers of blank, duplicate and truncated rows
    and of illegal neighbours; cost and audit, the initials of the cheapest edits; and a checksum of the repaired lines
    ``role:text``. Nulls, repeated turns and rows without conv_id are treated as in ``ordered_turns``.
    """
    rows = written(with_faults(ordered_turns(turns)))
    edits, costs = repair(rows, chunk_rows)
    count = lambda fault: F.sum((F.col("fault") == fault).cast("long"))
    faults = rows.groupBy("conv_id", "turn").agg(*(F.coalesce(count(f), F.lit(0)).alias(f) for f in ("blank", "duplicate", "truncated"))).groupBy(
        "conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
                       *(F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")))
    lines = repaired_turns(rows, edits).select("conv_id", "place", "audit", F.transform(
        "messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"])).alias("lines"))
    digests = lines.repartition("conv_id").sortWithinPartitions("conv_id", F.col("place").asc_nulls_last()).select(
        "conv_id", "audit", "lines").mapInArrow(_checksums, f"conv_id {_kind(rows)}, audit string, repaired_sha256 string")
    return faults.join(costs, "conv_id").join(digests, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
