"""Labelled web pages to train the page extractor on, made up from common page layouts.

Each page draws one layout for its article and some for what surrounds it, with
random words as text. Each part may lie under many further blocks, so that the
extractor learns from what holds a block at any depth. Pages labelled by people
can take their place.
"""

from __future__ import annotations

import random

WORDS = "the of and to in town river old new market people walked slowly winter stone bridge house letter many years after before light water paper small north road".split()

# What surrounds an article; {s} is a sentence, {w} a few words.
BEFORE = (
    '<nav><ul><li><a href="/">{w}</a></li><li><a href="/a">{w}</a></li><li><a href="/b">{w}</a></li></ul></nav>',
    '<header><div class="logo">{w}</div><p>{s}</p></header>', '<div id="header"><h2>{w}</h2><span>{s}</span></div>',
    '<div class="menu"><a href="/">{w}</a> | <a href="/x">{w}</a></div>', '<div class="cookie-notice"><p>{s}</p><button>{w}</button></div>',
    '<div class="ad">{s}</div>', '<div class="banner"><p>{s}</p></div>', '<div class="breadcrumb"><a href="/">{w}</a> &gt; {w}</div>',
    '<form action="/search"><label>{w}</label><input name="q"><button>{w}</button></form>', '<div role="alert" class="notice">{s}</div>',
)
AFTER = (
    '<footer>&copy; {w} &middot; {s}</footer>', '<footer><p>{s}</p><ul><li><a href="/t">{w}</a></li></ul></footer>', '<div id="footer"><p>&copy; {s}</p></div>',
    '<aside><h3>{w}</h3><p>{s}</p><p>{s}</p></aside>', '<div class="sidebar"><h4>{w}</h4><ul><li><a href="/r">{s}</a></li></ul></div>',
    '<section id="comments" class="comments"><h3>{w}</h3><div class="comment"><p>{s}</p></div><div class="comment"><p>{s} {s}</p></div></section>',
    '<div class="comment-list"><ol><li><b>{w}</b><p>{s} {s}</p></li></ol></div>', '<div class="related"><a href="/1">{s}</a><a href="/2">{s}</a></div>',
    '<form class="newsletter"><p>{s}</p><input type="email"><button>{w}</button></form>', '<div class="share social"><a href="#">{w}</a></div>',
    '<div class="ads sponsored"><p>{s}</p></div>', '<p class="advert">{s}</p>', '<section class="comments"><p>{s} {s}</p></section>', '<div id="comments"><p>{s}</p><p>{s}</p></div>',
    '<div class="comment"><p>{s} {s}</p></div>', '<footer><p>{s} {s}</p></footer>', '<aside><p>{s} {s}</p></aside>', '<div class="footer"><p>{s}</p></div>',
)
INSIDE = ('<div class="ad">{s}</div>', '<aside class="promo"><p>{s}</p></aside>', '<figure class="advertisement"><p>{s}</p></figure>')
ARTICLES = ("<article>{}</article>", '<main><article class="post">{}</article></main>', '<div class="content">{}</div>', '<div id="main"><div class="article-body">{}</div></div>', "<main>{}</main>", "<div>{}</div>", '<section class="story">{}</section>')


def labelled_pages(n: int = 1500, seed: int = 3) -> list[tuple[str, str]]:
    """Pages with their main text, blocks parted by blank lines."""
    rng = random.Random(seed)
    number = iter(range(1 << 30))
    words = lambda k: " ".join([rng.choice(WORDS) for _ in range(k)] + [f"n{next(number)}"])  # no block's text occurs twice
    sentence = lambda: words(rng.randrange(4, 25)).capitalize() + rng.choice([".", ".", ".", ".", "!", "", ""])

    def fill(layout: str) -> str:
        while "{s}" in layout or "{w}" in layout:
            layout = layout.replace("{s}", sentence(), 1).replace("{w}", words(rng.randrange(1, 3)), 1)
        return layout

    def nested(part: str) -> str:
        depth = rng.choice([0, 0, 0, 1, 3, 14])
        return "<div>" * depth + part + "</div>" * depth

    out = []
    for _ in range(n):
        main, body = [], []
        for k in range(rng.randrange(1, 9)):
            text = words(rng.randrange(3, 9)) if k == 0 else " ".join(sentence() for _ in range(rng.choice([1, 1, 2, 5, 12])))
            tag = rng.choice(["h1", "h1", "h2"]) if k == 0 else rng.choice(["p", "p", "p", "p", "p", "h2", "li", "blockquote", "td", "pre"])
            shell = {"li": "<ul><li>{}</li></ul>", "td": "<table><tr><td>{}</td></tr></table>"}.get(tag, f"<{tag}>{{}}</{tag}>")
            inner = text
            if tag == "p" and rng.random() < 0.1:
                first, second, rest = text.split(" ", 2)
                inner = f'{first} <a href="/l">{second}</a> {rest}'
            body.append(shell.format(inner))
            main.append(text)
            if rng.random() < 0.08:
                body.append(fill(rng.choice(INSIDE)))
        before = "".join(nested(fill(x)) for x in rng.sample(BEFORE, rng.randrange(0, 4)))
        after = "".join(nested(fill(x)) for x in rng.sample(AFTER, rng.randrange(0, 4)))
        article = nested(rng.choice(ARTICLES).format(nested("".join(body))))
        out.append((f"<html><head><title>{main[0]}</title></head><body>{before}{article}{after}</body></html>", "\n\n".join(main)))
    return out

