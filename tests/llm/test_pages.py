"""Main texts of pages whose article is known. All pages are made up for the test."""

import html
import random
import re

from pyspark.sql import functions as F

from foglamp.llm import pages

TEMPLATES = [
    """<!DOCTYPE html><html><head><title>{title}</title><style>p {{ }}</style></head><body><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice">We use cookies. <button>Accept</button></div><article><header><h1>{title}</h1><p>By somebody</p></header>{body}
<form><p>Sign up</p><input></form></article><section id="comments"><article class="comment"><p>Nice {n}!</p></article></section>
<footer>&copy; Site {n}</footer></body></html>""",
    """<html><title>{title}</title><body><table class=menu><tr><td><a href=/a>One</a><td><a href=/b>Two</a></table><h1>{title}</h1>
<div id="post-{n}">{body}</div><div>Read our terms before you copy.</div><div class='SideBar'><p>Other {n}</p></div>
<script>document.write("<p>no</p>")</script><p hidden>secret</p>""",
]


def site(draw, template, n):
    words = ["tea", "Über", "1 < 2", "R&D", "“quoted”", "of", "the", "end.", "x y"]
    text = lambda k: " ".join(draw.choice(words) for _ in range(k))
    out = []
    for k in range(n):
        title, paragraphs = f"Title {k} {text(3)}", [text(draw.randrange(1, 40)) for _ in range(draw.randrange(1, 8))]
        tag = lambda p: draw.choice(["<p>{}</p>", "<p>{}", "<h2>{}</h2>", "<ul><li>{}</ul>", "<div><b>{}</div>", "<p>\n {} <!-- <p> --></p>"]).format(
            html.escape(p).replace(" ", draw.choice([" ", "\n  ", "<br>", " <i></i>"]), 1))
        page = TEMPLATES[template].format(title=html.escape(title), n=k, body="".join(map(tag, paragraphs)))
        out.append((page, "\n".join(" ".join(p.split()) for p in [title, *paragraphs])))
    return out


def test_articles_of_two_sites(spark):
    draw = random.Random(5)
    known = {(t, k): page for t in (0, 1) for k, page in enumerate(site(draw, t, 40))}
    rows = [(100 * t + k, f"https://user@www{t}.Example.com:80/{k}", page, "x") for (t, k), (page, _) in known.items()]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string, wrapper string").repartition(7)
    got = {r["page_id"]: r["text"] for r in pages.extract(docs).collect()}
    # The second site marks its article only by a name, and has the headline outside.
    want = {100 * t + k: text if t == 0 else text.partition("\n")[2] for (t, k), (_, text) in known.items()}
    assert got == want


def test_alignment_finds_constants_groups_and_slots():
    page = lambda title, paragraphs: f"<title>{title}</title><div><h1>{title}</h1>{''.join(f'<p>{p}</p>' for p in paragraphs)}<p>Share this</p></div>"
    made = [pages.page_wrapper(page(f"T{k}", [f"text {k} {j}" for j in range(k % 4)])) for k in range(12)]
    whole = made[0]
    for other in made[1:]:
        whole = pages.aligned(whole, other)
    assert pages.expression(whole) == "<div><h1>(#text?)</h1>(#text? </p>? <p>?)+Share this(</p>?)</div>"
    halves = [made[0], made[6]]
    for k in range(1, 6):
        halves = [pages.aligned(halves[0], made[k]), pages.aligned(halves[1], made[k + 6])]
    assert pages.expression(pages.aligned(*halves)) == pages.expression(whole)


def test_broken_and_odd_pages(spark):
    texts = {None: "", "": "", "plain &amp; simple": "plain & simple", "<p>a<p>b</div><b>c": "a\nbc", "<p>cut <a href='x": "cut",
             "<a title=it's>one</a> two 'three'": "one two 'three'", "<div>" * 3000 + "deep": "deep", "x" * 2_000_000: "x" * 2_000_000,
             "<!-- open <p>no": "", "<nav>only</nav>": ""}
    rows = [(k, None if k % 2 else f"http://h{k}.org/", page) for k, page in enumerate(texts)]
    got = {r["page_id"]: r["text"] for r in pages.extract(spark.createDataFrame([*rows, rows[2]], "page_id int, url string, html string")).collect()}
    assert got == dict(enumerate(texts.values()))
    assert pages.extract(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0


def test_all_pages(spark, sf0001):
    given = spark.read.parquet(f"{sf0001}/pages.parquet").collect()
    got = {r["page_id"]: r for r in pages.corpus_pages(spark, sf0001).collect()}
    assert len(got) == len(given)
    for row in given:
        article = re.search("(?s)<article>(.*?)(?:</article>|<footer|$)", row["html"])[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        text = "\n".join(filter(None, blocks))
        assert got[row["page_id"]]["text"] == text and got[row["page_id"]]["n_chars"] == len(text)
