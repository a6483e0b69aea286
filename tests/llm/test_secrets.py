"""Secret spans against Python's regular expressions, and random strings held out from training.

All credentials here are made up for the test.
"""

import random
import re

import pytest

from foglamp.llm import secrets

ASSIGN = re.compile(r"""(?ia:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def expected(text):
    text, out = text or "", []
    out += [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    out += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(x[2] for x in sorted(out))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    parts = ["password = 'hunter22'", "API_KEY:abcdef1", "apikey=\"x\"", "secret=token:abcdefgh", "Token  : é", "AKIA" + "Q7" * 8,
             "AKIA12", "deadbeef" * 4, "0123abc", "\U0001f600", "été", "passwd", "=", "token=" + "ab12" * 8, "plain words", "\n"]
    return [None, "", *(" ".join(draw.choice(parts) for _ in range(draw.randrange(1, 25))) for _ in range(200))]


def test_rules_match_python(spark, texts, odd_documents, odd_rows, no_documents):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    none = secrets.fit(secrets.labelled_strings(no_documents))
    found = secrets.find_secrets(docs, none).select("doc_id", secrets._listed("base").alias("base"), "added").collect()
    assert {r["doc_id"]: r["base"] for r in found} == {k: expected(t) for k, t in enumerate(texts)}
    assert not any(r["added"] for r in found)
    assert secrets.find_secrets(odd_documents, none).count() == len(odd_rows)
    assert secrets.find_secrets(no_documents, none).count() == 0


def test_very_long_strings_and_very_many_matches(spark):
    ratios = [1.0] * len(secrets.SYMBOLS) ** 2
    run, pair = "Ab3+" * 250_000, "token=abcdefg1 " + "Qx7" * 9 + " "
    docs = spark.createDataFrame([(1, f"see {run} here"), (2, pair * 40_000)], "doc_id long, text string")
    one, many = secrets.find_secrets(docs, ratios).orderBy("doc_id").collect()
    assert (one["base"], [(s["start"], s["end"]) for s in one["added"]]) == ([], [(4, 4 + len(run))])
    assert [s["start"] for s in many["base"]] == [len(pair) * k for k in range(40_000)]
    assert [s["start"] for s in many["added"]] == [len(pair) * k + 15 for k in range(40_000)]


def test_models_tell_random_strings_from_words(spark):
    draw = random.Random(8)
    letters = secrets.SYMBOLS[:62]
    key = lambda: "".join(draw.choice(letters) for _ in range(32))
    syllables = ["er", "in", "the", "con", "ta", "ble", "get", "set", "_", "value", "name", "max"]
    word = lambda: "".join(draw.choice(syllables) for _ in range(9))
    strings = [(key(), True) for _ in range(300)] + [(word(), False) for _ in range(300)]
    ratios = secrets.fit(spark.createDataFrame(strings, "string string, is_random boolean"))
    rows = [(k, f"see {key() if k % 2 else word()} here") for k in range(200)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), ratios).collect()
    right = sum((len(r["added"]) == 1) == (r["doc_id"] % 2 == 1) for r in found)
    assert right >= 196
    assert all((s["start"], s["end"]) == (4, 36) for r in found if r["doc_id"] % 2 for s in r["added"])


def test_assigned_values_are_labelled_random(spark):
    rows = [(1, "my_api_key: Ab3dEfGh.iJkL9mNo and usual_name"), (2, "token=QwErTy12UiOp"), (3, "see ZxCvBn34MmKk here"), (4, None),
            (5, "other_secret = " + "AKIA" + "Q7" * 8)]
    got = secrets.labelled_strings(spark.createDataFrame(rows, "doc_id long, text string")).distinct().collect()
    assert {r["string"] for r in got if r["is_random"]} == {"Ab3dEfGh", "iJkL9mNo", "QwErTy12UiOp", "AKIA" + "Q7" * 8}
    assert {r["string"] for r in got if not r["is_random"]} == {"my_api_key", "usual_name", "ZxCvBn34MmKk", "other_secret"}


def test_assigned_keys_teach_what_free_standing_keys_look_like(spark):
    draw = random.Random(5)
    key = lambda: "".join(draw.choice(secrets.SYMBOLS[:62]) for _ in range(40))
    usual = lambda: "_".join(draw.choice(["value", "number", "maximum", "container", "setting"]) for _ in range(4))
    rows = [(k, f"{usual()} {usual()} api_key: {key()}") for k in range(300)]
    ratios = secrets.fit(secrets.labelled_strings(spark.createDataFrame(rows, "doc_id long, text string")))
    free = spark.createDataFrame([(k, f"see {key() if k % 2 else usual()} here") for k in range(200)], "doc_id long, text string")
    found = secrets.find_secrets(free, ratios).collect()
    assert sum(len(r["added"]) == r["doc_id"] % 2 for r in found) >= 196
