import itertools

import numpy as np
import pytest

from slotmill.llm import main_text
from slotmill.llm.page_layouts import labelled_pages
from slotmill.llm.page_tree import read_page


@pytest.fixture(scope="module")
def model():
    return main_text.fit_content_model()


def texts_of(page):
    tree = read_page(page)
    return [text for text, tag in zip(tree.text, tree.tag, strict=True) if not tag]


@pytest.mark.parametrize(("page", "texts"), [
    ("<p><b>One<br><p>two &amp; three&nbsp;&copy <p>x &am", ["One", "two & three ©", "x &am"]),
    ("a<!-- <p>no</p> -->b<!-- never ends <p>c", ["ab"]),
    ("<script>if (a</p>b) '</div>'</script ><style>p{}</style>t<script>never ends <p>c", ["t"]),
    ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>e</li>f", ["a", "b", "c", "d", "ef"]),
    ("<table><tr><td>a<td>b<tr><th>c</table>", ["a", "b", "c"]),
    ("<a title='>' href=\"x>y\">in link</a> 1 < 2 & 3 > 2 <div class=\"cut", ["in link 1 < 2 & 3 > 2"]),
    ("<svg><div>no</svg><div><button>no</div>yes</p></div>", ["yes"]),
    ("<DIV>A\n\t B</DIV>  <Hr>C &lt;p&gt;", ["A B", "C <p>"]),
    ("", []),
])
def test_pages_are_read_as_browsers_do(page, texts):
    assert texts_of(page) == texts


@pytest.mark.parametrize("piece", ["<", "<a ", "<!--", "<p class=\"", "<li><div>", "<script>", "</p>", "='", "&am", "<a href=x>"])
def test_long_broken_pages_take_little_time(model, piece):
    assert len(main_text.main_texts([piece * 20000], model)) == 1


def test_marginals_equal_those_of_all_labellings():
    trees = [read_page("<div class=x>a<p>b</p><ul><li>c</ul></div>"), read_page("<p>a long text here.<p>b")]
    rng = np.random.default_rng(5)
    weights, potentials = rng.normal(size=main_text.PLACES), rng.normal(size=(2, 2, 2))
    found, joint = main_text.Forest(trees).marginals(weights, potentials)
    at = 0
    for tree in trees:
        forest, count = main_text.Forest([tree]), len(tree.parent)
        own = np.bincount(forest.node_of, weights[forest.places], count)
        total, expected = 0.0, np.zeros(count)
        both = np.zeros((count, 2, 2))
        for states in itertools.product((0, 1), repeat=count):
            score = np.dot(states, own) + sum(potentials[int(not tree.tag[i]), states[tree.parent[i]], states[i]] for i in range(1, count))
            total += np.exp(score)
            expected += np.exp(score) * np.array(states)
            for i in range(1, count):
                both[i, states[tree.parent[i]], states[i]] += np.exp(score)
        assert np.allclose(found[at : at + count], expected / total)
        assert np.allclose(joint[at : at + count], both / total)
        at += count


def test_most_unseen_pages_are_extracted_exactly(model):
    pages = list(labelled_pages(300, seed=99))
    found = main_text.main_texts([page for page, _ in pages], model)
    exact = sum(set(text.split("\n\n")) == {" ".join(b.split()) for b in main.split("\n\n")} for text, (_, main) in zip(found, pages, strict=True))
    assert exact >= 0.92 * len(pages)


def test_article_among_other_parts(spark, model):
    # A made-up page with all the parts that don't belong to the article.
    page = """<html><head><title>No</title></head><body><header><a href=/>Site</a></header><nav><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul></nav>
        <div class="cookie-notice">We use cookies. <button>Fine</button></div><div class="wrapper"><article><h1>Head&shy;line</h1><p>First   paragraph.</p>
        <div class="ad">Buy this now.</div><p>Second &amp; last, a little longer than the first one.</p></article>
        <aside class="sidebar"><p>Other things to read.</p></aside><section id="comments"><p>I liked this article a lot, thank you for writing it.</p></section>
        </div><form>Mail <input></form><footer>&copy; Site</footer>"""
    rows = [(1, page, "x"), (1, page, "x"), (2, None, "x"), (3, "", None), (4, "Only text", "x")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id int, html string, text string"), keep=("page_id", "text"), model=model).collect()
    main = "Head­line\n\nFirst paragraph.\n\nSecond & last, a little longer than the first one."
    assert sorted((r.page.page_id, r.text) for r in found)[:4] == [(1, main), (1, main), (2, ""), (3, "")]
    assert len(found) == 5
