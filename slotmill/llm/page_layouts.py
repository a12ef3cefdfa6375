"""Made-up pages in common layouts, whose main text is known.

They teach the content model what menus, sidebars, notices and comments look like
when no labelled pages of one's own are at hand. The words mean nothing, so that only
structure, lengths and the names of elements can be learned.
"""

from __future__ import annotations

import html
import random
from collections.abc import Iterator

#: Elements that hold the main text, as tag and class.
MAIN = """article; main; div content; div main-content; div post; div entry-content; div article-body; section story; div; td; div text;
    article post hentry; div page-content; section; div body-copy; div markdown""".split(";")

#: Elements beside the main text: what they hold, and their tags and classes.
BESIDE = {
    "links": """nav; nav navbar; ul menu; div menu; div navigation; div nav-main; ul breadcrumb; div breadcrumbs; div toc; div pagination; div pager;
        div tags; div share; div social; ul share-buttons; div topbar; aside; div related; div related-posts; aside sidebar; div sidebar; div widget;
        section recommended; div read-more; td; div; ul; header; footer""",
    "short": """header; div header; header site-header; div masthead; div cookie-notice; div cookie-banner; div notice; div alert; div consent; div gdpr;
        div popup; div modal; div banner; div ad; div ads; div advert; div advertisement; div sponsored; aside promo; div promo; ins adsbygoogle;
        div sponsor; div subscribe; div newsletter; div paywall; footer; footer site-footer; div footer; div copyright; div legal; div disclaimer;
        aside; div sidebar; div widget; div meta; div byline; div hidden""",
    "form": "form; form search; form newsletter; div login; form contact; div search; form comment-form; fieldset",
    "comments": """section comments; div comments; div comment-list; ol commentlist; div disqus; div discussion; div responses; div reviews;
        section reader-comments; ul comments; div respond; div replies""",
}

_LETTERS = "aeiourstlnmdkcbgé"


def _words(rng: random.Random, count: int) -> str:
    mark = rng.choice(["", "", "", "", "#", "|", "***", "%%", "&amp;"])
    words = ["".join(rng.choices(_LETTERS, k=rng.randint(1, 9))) + (mark if rng.random() < 0.5 else "") for _ in range(count)]
    return " ".join(words).capitalize() + rng.choice([".", ".", ".", "", "!", ":"])


def _element(rng: random.Random, kind: str, inner: str) -> str:
    tag, *names = kind.split()
    label = f' {rng.choice(["class", "class", "id"])}="{" ".join(names)}"' if names else ""
    inner = f"<tr><td>{inner}</td></tr>" if tag == "table" else inner
    return f"<{tag}{label}>{inner}</{tag}>"


def _links(rng: random.Random) -> str:
    links = [f'<a href="/{i}">{_words(rng, rng.randint(1, 5))}</a>' for i in range(rng.randint(2, 9))]
    return rng.choice([f"<ul><li>{'</li><li>'.join(links)}</li></ul>", " | ".join(links), f"<p>{'</p><p>'.join(links)}</p>"])


def _beside(rng: random.Random, what: str) -> str:
    kind = rng.choice(BESIDE[what].split(";"))
    if what == "links":
        inner = _links(rng)
    elif what == "form":
        inner = f"<label>{_words(rng, 3)}</label> <input name=q> {_words(rng, rng.randint(1, 12))}<button>{_words(rng, 1)}</button>"
    elif what == "short":
        texts = [_words(rng, rng.randint(1, 30)) for _ in range(rng.choice([1, 1, 1, 2, 3]))]
        inner = "".join(f"<p>{t}</p>" for t in texts) if rng.random() < 0.5 else "<br>".join(texts)
        inner = f"&copy; {inner}" if "footer" in kind or "copyright" in kind else inner
    else:
        comments = [f"<div class=comment><b>{_words(rng, 2)}</b> <p>{_words(rng, rng.randint(1, 90))}</p></div>" for _ in range(rng.randint(1, 8))]
        inner = f"<h3>{_words(rng, 2)}</h3>{''.join(comments)}"
    return _element(rng, kind, inner)


def _main(rng: random.Random) -> Iterator[tuple[str, str]]:
    """Blocks of main text with their markup."""
    for i in range(rng.choice([1, 2, 4, 8, 16, 30])):
        text = _words(rng, rng.choice([1, 3, 10, 40, 90, 200]))
        tag = rng.choice(["h1"] if i == 0 and rng.random() < 0.8 else ["p"] * 12 + ["h2", "h3", "blockquote", "pre", "div", "li"])
        start, end = ("<ul><li>", "</li></ul>") if tag == "li" else (f"<{tag}>", f"</{tag}>")
        if tag == "p" and rng.random() < 0.3:
            start, end = "<p><b>", "<br>"
        elif rng.random() < 0.1:
            link = _words(rng, 2)
            start, text = f'{start}<a href="/x">{link}</a>', f" {text}"
            yield start + text + end, link + text
            continue
        yield start + text + end, text


def labelled_pages(count: int, seed: int = 1) -> Iterator[tuple[str, str]]:
    """Pages and their main texts, blocks parted by blank lines."""
    rng = random.Random(seed)
    for _ in range(count):
        blocks = list(_main(rng))
        inside = [markup for markup, _ in blocks]
        for what in rng.choices(["links", "short", "form", "comments"], [3, 4, 1, 2], k=rng.choice([0, 0, 0, 1, 2])):
            inside.insert(len(inside) if what == "comments" else rng.randint(1, len(inside)), _beside(rng, what))
        before = [_beside(rng, rng.choice(["links", "links", "short", "short", "form"])) for _ in range(rng.randint(0, 4))]
        after = [_beside(rng, rng.choice(["links", "short", "short", "comments", "form"])) for _ in range(rng.randint(0, 4))]
        body = "".join([*before, _element(rng, rng.choice(MAIN), "".join(inside)), *after])
        for _ in range(rng.choice([0, 0, 1, 2])):
            body = _element(rng, rng.choice(["div", "div wrapper", "div container", "table", "div page", "div row"]), body)
        yield body, html.unescape("\n\n".join(text for _, text in blocks))
