"""The filter audit against running every order over small rows."""

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from foglamp.llm import filter_audit


def failed(text, doc_id, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any(t == text and i is not None and doc_id is not None and i < doc_id for i, t, *_ in rows)}


def expected(rows, good, toxic):
    """Runs all orders one by one."""
    rows = [(i, t or "", part or "") for i, t, part in rows]
    fails = [failed(t, i, rows) for i, t, _ in rows]
    out = {}
    for part in {r[2] for r in rows}:
        mine = [k for k, r in enumerate(rows) if r[2] == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [k for k in left if fails[k][f]]
                early = [k for k in mine if k not in left and fails[k][f]]
                left = [k for k in left if not fails[k][f]]
                shapley[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(early), sum(fails[k][f] and sum(fails[k].values()) == 1 for k in mine),
                    sum(rows[k][0] in good for k in gone), sum(rows[k][0] in toxic for k in gone), f]
        for (p, *_), row in out.items():
            if p == part:
                row[-1] = shapley[row[-1]]
    return {k: tuple(v) for k, v in out.items()}


def audit(docs, good, toxic):
    ids = lambda some: docs.sparkSession.createDataFrame([(i,) for i in some], "doc_id long")
    counts = filter_audit.failure_counts(docs, "lang", filter_audit.word_and_character_failures(F.col("text")), ids(good), ids(toxic))
    got = filter_audit.order_effects(counts, "ABCDE").collect()
    assert len({tuple(r)[:3] for r in got}) == len(got)
    return {tuple(r)[:3]: tuple(r)[3:] for r in got}


def test_all_orders(spark):
    draw = random.Random(2)
    words = ["one", "Two", "THREE", "été", "#", "x|y", *(f"w{k}" for k in range(400))]
    texts = [" ".join(draw.choice(words[:draw.choice([6, 60, 406])]) for _ in range(draw.choice([3, 99, 100, 130]))) for _ in range(40)]
    rows = [(k, draw.choice(texts), draw.choice(["en", "de", None, ""])) for k in range(150)] + [(200, None, "en"), (201, "", "de"), (202, " ", "fr"), (203, "", "fr"), (203, "other", "fr")]
    good, toxic = set(range(0, 200, 3)), set(range(0, 210, 7))
    got = audit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), good, toxic)
    assert got == expected(rows, good, toxic)


def test_odd_rows(spark, odd_documents, odd_rows, no_documents):
    rows = [r[:3] for r in odd_rows]
    assert audit(odd_documents, {3, 6}, {1}) == expected(rows, {3, 6}, {1})
    assert audit(no_documents, set(), set()) == {}


def test_all_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang").collect()
    labels = spark.read.parquet(f"{sf0001}/labels.parquet").collect()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.corpus_filter_audit(spark, sf0001).collect()}
    assert got == expected([tuple(r) for r in docs], {r["doc_id"] for r in labels if r["quality"] == 1}, {r["doc_id"] for r in labels if r["toxic"] == 1})
