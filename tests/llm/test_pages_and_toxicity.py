"""Page texts and toxicity scores on small made-up input."""

from __future__ import annotations

import random

from courtstat.llm import pages, toxicity


def page(title: str, body: str, notice: str = "Read our rules") -> str:
    return (
        f"<html><head><title>x</title><script>var a='</p>'</script></head><body><nav><a href=/>Home</a></nav>"
        f"<div><div><span>{notice}</span></div><div><h1>{title}</h1>{body}</div></div><footer>&copy; us</footer>"
    )


def test_main_text(spark):
    """Made-up pages: the notice is the same on all pages of a host, and no name marks it."""
    host = "http://a.example/"
    rows = [(i, f"{host}{i}", page(f"Title {i}", f"<p>First  {i}&eacute;<br>more<p>Second &amp; last {i}")) for i in range(6)]
    rows += [(7, None, None), (8, "b", ""), (9, f"{host}9", '<article><p>Text<div class="comments">no</div></article><aside>no</aside>')]
    got = {r["page_id"]: r["text"] for r in pages.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\nFirst {i}é more\nSecond & last {i}" for i in range(6)} | {7: "", 8: "", 9: "Text"}


def text_of(html: str) -> str:
    """The text of a page that stands alone."""
    _, _, labels, _, nodes, pieces = pages.described(html)
    return pages.main_text(labels, nodes, pieces, set())


def test_names_of_elements():
    """Made-up pages: a class says little if it only mentions an aside, and nothing if it holds most of the page."""
    assert text_of('<div id="content" class="no-sidebar"><p>Main</div>') == "Main"
    assert text_of('<p>A</p><div class="share-price">12</div><div id="related-work">Others</div>') == "A\n12\nOthers"
    assert text_of('<p>The long text</p><div class="share-buttons">Tell</div><div class="cookie-notice">Ok</div>one <i class="ad">x</i>line') == "The long text\none line"
    assert text_of(f'<div class="widget"><p>{"word " * 50}</div><p>more') == f"{('word ' * 50).strip()}\nmore"


def test_deep_and_odd_pages():
    assert text_of("<div>" * 30_000 + "deep" + "</div>" * 30_000) == "deep"
    assert text_of("<p>a<p>b</div></p><table><tr><td>c<td>d</table></html>e") == "a\nb\nc\nd\ne"
    assert text_of("a<b") == "a" or text_of("a<b") == "a<b"


def test_tree_matching_equals_brute_force():
    """Made-up layouts with different labels among siblings, against every way to pair them."""
    draw = random.Random(2)

    def tree() -> tuple[list[str], list[int]]:
        labels, parents = ["a"], [-1]
        for _ in range(draw.randint(0, 9)):
            parent, label = draw.randrange(len(labels)), draw.choice("abc")
            if all(p != parent or x != label for x, p in zip(labels, parents, strict=True)):
                labels.append(label)
                parents.append(parent)
        return labels, parents

    def most(a: tuple, b: tuple, x: int, y: int) -> int:
        if a[0][x] != b[0][y]:
            return 0
        xs, ys = ([i for i, p in enumerate(t[1]) if p == at] for t, at in ((a, x), (b, y)))

        def pairs(i: int, j: int) -> int:
            if i == len(xs) or j == len(ys):
                return 0
            n = most(a, b, xs[i], ys[j])
            return max(pairs(i + 1, j), pairs(i, j + 1), n and n + pairs(i + 1, j + 1))

        return 1 + pairs(0, 0)

    for _ in range(300):
        a, b = tree(), tree()
        found = pages.aligned(a, b)
        assert len(found) == most(a, b, 0, 0)
        assert all(a[0][x] == b[0][y] and found.get(a[1][x], -1) == b[1][y] for x, y in found.items())


def test_constant_text_inside_an_article(spark):
    """Made-up shop pages: a notice on all of them is template; what two products have in common isn't."""
    same = lambda i: "<table><tr><td>Waterproof<td>Yes</table><div>Made by hand in our own works.</div>" if i < 2 else f"<div>Made by {i}</div>"
    html = [f"<article><h1>Item {i}</h1><p>We use cookies.</p><p>{f'About item {i} and more. ' * 5}</p>{same(i)}</article>" for i in range(8)]
    rows = [(i, f"http://shop.example/{i}", h) for i, h in enumerate(html)]
    got = {r["page_id"]: r["text"] for r in pages.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    about = lambda i: f"Item {i}\n{(f'About item {i} and more. ' * 5).strip()}\n"
    assert got == {i: about(i) + "Waterproof\nYes\nMade by hand in our own works." for i in (0, 1)} | {i: about(i) + f"Made by {i}" for i in range(2, 8)}


def test_headings_and_all_articles_are_kept():
    """Made-up pages: what stands beside a long section is main text too."""
    long = "word " * 200
    assert text_of(f"<article><h1>Title</h1><div>{long}</div></article>") == f"Title\n{long.strip()}"
    assert text_of("<body><article>First one</article><article>Second</article>") == "First one\nSecond"


def test_copies_of_a_page_keep_their_text(spark):
    rows = [(i, "http://a.example/", "<article><p>Same text</article>") for i in range(5)]
    got = pages.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert [r["text"] for r in got.collect()] == ["Same text"] * 5


def test_template_is_what_recurs_around_different_articles(spark):
    """Made-up pages: copies of an article with other adverts, and a rare layout with constant text between its neighbours."""
    long = lambda i: f"Article {i} tells of {i} " * 9
    copy = lambda i: f"<article><h1>News</h1><div><p>{long('x')}</div></article><div>Buy {i}</div>"
    rare = lambda i: f"<div>{long(i)}</div><div>Read our rules</div><div>{long(-i)}</div>"
    html = [copy(i) for i in range(20)] + [f"<article><p>{long(i)}</article>" for i in range(20, 57)] + [rare(i) for i in (57, 58, 59)]
    rows = [(i, f"http://a.example/{i}", h) for i, h in enumerate(html)]
    got = {r["page_id"]: r["text"] for r in pages.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {i: f"News\n{long('x').strip()}" for i in range(20)} | {i: long(i).strip() for i in range(20, 57)}
    assert got == want | {i: f"{long(i).strip()}\n{long(-i).strip()}" for i in (57, 58, 59)}


def test_toxicity_on_texts_held_out(spark):
    """Made-up texts, toxic if they hold one of two invented insults."""
    draw = random.Random(1)
    common = ["".join(draw.choices("aeioutnrs", k=4)) for _ in range(200)]
    texts = [draw.choices(common, k=80) for _ in range(600)]
    toxic = [i % 4 == 0 for i in range(600)]
    for text, bad in zip(texts, toxic, strict=True):
        if bad:
            text[draw.randrange(80)] = draw.choice(["Grobnik!", "zulpert"])
    rows = [(i, " ".join(t), "en") for i, t in enumerate(texts)] + [(None, None, None), (900, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(toxic[i])) for i in range(400)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.toxicity(docs, labels).collect()}
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got.values())
    right = sum((got[i]["score"] >= toxicity.THRESHOLD) == toxic[i] for i in range(400, 600))
    assert right >= 190 and not got[900]["flagged"]
    assert toxicity.toxicity(docs, labels.limit(0)).count() == len(rows)
    assert toxicity.toxicity(docs.limit(0), labels).count() == 0
