"""Conversation repair against searching all edits. All chat turns are made up for the test."""

import hashlib
import heapq
import random
import re

from foglamp.llm import conversations

LEGAL = {"su", "ua", "au"}


def fault(rows, k):
    role, text = rows[k]
    if not re.search(r"[^\x20\x09-\x0D]", text):
        return "blank"
    if (role, text) in rows[:k]:
        return "duplicate"
    return None if re.search(r"[.!?][\x20\x09-\x0D]*\Z", text) else "truncated"


def cheapest(rows):
    """Cost, initials and lines of the best edits, by searching them in order of cost, then initials."""
    faults = [fault(rows, k) for k in range(len(rows))]
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, k, roles, lines = heapq.heappop(queue)
        state = (k, roles[-1:], roles == "")
        if state in seen:
            continue
        seen.add(state)
        if k == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(lines)
        steps = [(3, "I", k, r, f"{r}:") for r in ("user", "assistant")]
        if k < len(rows):
            role, text = rows[k]
            steps.append((4, "D", k + 1, "", None))
            if faults[k] not in ("blank", "duplicate"):
                extra = 3 * (faults[k] == "truncated")
                steps += [(3 + extra, "R", k + 1, r, f"{r}:{text}") for r in ("user", "assistant")] + [(extra, "K", k + 1, role, f"{role}:{text}")]
        for more, edit, at, role, line in steps:
            new = roles + role[:1]
            if role and not re.fullmatch("s?(ua)*u?", new):
                continue
            heapq.heappush(queue, (cost + more, audit + edit, at, new, lines + ((line,) if line is not None else ())))


def expected(turns):
    turns = sorted(((t, r or " ", x or (" " if x is None else "")) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0))
    rows = [t[1:] for t in turns]
    numbers = [t[0] for t in turns if t[0] is not None]
    faults = [fault(rows, k) for k in range(len(rows))]
    cost, audit, lines = cheapest(rows)
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in LEGAL for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest())


def conversation(draw, n):
    role = lambda: draw.choice(["user", "user", "assistant", "assistant", "system", "tool", None])
    text = lambda: draw.choice(["", " \n", "Yes.", "No! ", "cut off", "Why?\t", None, f"Line {draw.random()}.", f"part {draw.random()}"])
    return [(draw.choice([k, k, k, k + 20, None]) if draw.random() < .2 else k, role(), text()) for k in range(n)]


def test_every_repair_is_the_cheapest(spark):
    draw = random.Random(3)
    talks = {k: conversation(draw, draw.randrange(1, 13)) for k in range(300)}
    for talk in talks.values():
        # Turns that repeat would leave the order open.
        used = set()
        talk[:] = [t for t in talk if t[0] not in used and not used.add(t[0])]
    rows = [(k, *t, "x", 1) for k, talk in talks.items() for t in talk] + [(None, 1, "user", "No conversation.", "x", 1)]
    docs = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string, fault int")
    want = {k: expected(talk) for k, talk in talks.items()}
    for size in (conversations.CHUNK_ROWS, 3):
        got = conversations.repair_report(docs, size).collect()
        assert len(got) == len(talks)
        assert {r["conv_id"]: tuple(r)[1:] for r in got} == want


def test_long_conversations_and_none(spark):
    draw = random.Random(4)
    long = [(k, draw.choice(["user", "assistant"]), f"{draw.random()}" + draw.choice([".", ""])) for k in range(3000)]
    rows = [("a", *t) for t in long] + [("b", k, "user", f"Question {k}?") for k in range(2000)] + [("c", None, None, None)]
    docs = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    got = {r["conv_id"]: tuple(r)[1:] for r in conversations.repair_report(docs, 64).collect()}
    assert got == {c: expected([r[1:] for r in rows if r[0] == c]) for c in "abc"}
    assert conversations.repair_report(docs.where("false")).count() == 0


def test_few_vectors_can_follow():
    assert len(conversations.vectors()) < 200
    # After some rows in turn, all speculative runs have become one.
    assert len(set(conversations.speculated("ua" * 4)[0])) == 1
