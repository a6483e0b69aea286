"""Merkle fingerprints: equality, located edits and the order of neighbours."""

import hashlib

from foglamp.llm import fingerprints as fp


def test_tree_locates_edits():
    text = "First line. It goes on for a while, longer than one leaf can hold.\nSecond line.\n\nNew section."
    a, b = fp.fingerprint(text), fp.fingerprint(text.replace("Second", "Changed"))
    assert a == fp.fingerprint(text) and a != b
    assert fp.differences(a, b) == [(0, 1)] and fp.differences(a, a) == []
    assert 0.5 < fp.likeness(a, b) < 1 and fp.likeness(a, fp.fingerprint("Nothing alike!")) == 0
    assert fp.fingerprint("a\n\nb") != fp.fingerprint("a\nb") != fp.fingerprint("ab")


def test_an_edit_is_one_difference():
    sections = [[f"Line {i} of part {k}." for i in range(5)] for k in range(3)]
    text = lambda parts: fp.fingerprint("\n\n".join("\n".join(p) for p in parts))
    first, second, third = sections
    assert fp.differences(text(sections), text([["New.", *first], second, third])) == [(0, 0)]
    assert fp.differences(text(sections), text([first, [*second[:2], "New.", "Newer.", *second[2:]], third])) == [(1, 2)]
    assert fp.differences(text(sections), text([first, [*second[:2], *second[3:]], third])) == [(1, 2)]
    assert fp.differences(text(sections), text([first, second, third[:4]])) == [(2, 3)]
    assert fp.differences(text(sections), text([first, ["Changed.", *second[1:]], [*third[:3], "Changed.", third[4]]])) == [(1, 0), (2, 3)]


def test_leaves_hold_the_whole_text(documents):
    for _, text in documents:
        for line in text.split("\n"):
            assert "".join(fp._LEAF.findall(line)) == line


def expected(rows):
    out = []
    for k, (doc_id, text) in enumerate(rows):
        half, following = len(text) // 2, rows[(k + 1) % len(rows)][1]
        edited = text[:len(text) - half] + following[:half]
        prints = [fp.fingerprint(x) for x in (text, edited, following)]
        out.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), *prints[:2],
                    fp.likeness(prints[0], prints[1]), fp.likeness(prints[0], prints[2])))
    return out


def test_every_document_meets_the_next(spark, documents, odd_documents, odd_rows, no_documents):
    docs = spark.createDataFrame(documents, "doc_id long, text string").repartition(5)
    got = sorted(map(tuple, fp.edit_report(docs).collect()), reverse=True)
    assert got == expected(sorted(documents, reverse=True))
    assert sum(r[5] for r in got) > 3 * sum(r[6] for r in got)
    assert fp.edit_report(odd_documents).count() == len(odd_rows)
    only = spark.createDataFrame([(None, "alone"), (None, None)], "doc_id long, text string")
    assert fp.edit_report(only).count() == 2
    assert fp.edit_report(no_documents).count() == 0
