"""Made-up labelled pages that teach the main-text model how sites are laid out.

``data-label`` marks an element as ``keep`` (main text) or ``drop``; what is inside
inherits it. Pages vary in containers, class names, order and length, and some have
neither telling tags nor telling names, so the model has to weigh all its features.
"""

from __future__ import annotations

import random

_SYLLABLES = "an be co da el fi go hu in ka lo mi no or pa qui ra se tu ve".split()
_MENU = ["nav", "div class=menu", "div id=navigation", "ul class=nav", "div role=navigation", "div class=breadcrumb", "div"]
_TOP = ["header", "div class=header", "div id=masthead", "div class=banner", "div class=site-title"]
_SIDE = ["aside", "div class=sidebar", "div id=side", "section class=related", "div class=widget", "div class=share-social"]
_NOTICE = ["div class=cookie-notice", "div class=notice", "div id=consent", "div class=newsletter", "div class=popup-modal",
           "div class=alert", "div role=alert"]
_ADVERT = ["div class=ad", "div class=ads", "div class=advert", "div id=sponsored", "div class=promo", "div class=advertisement",
           "aside class=ad", "section class=sponsor"]
_COMMENTS = ["section class=comments", "div id=comments", "div class=comment-list", "ol class=commentlist", "div class=discussion",
             "section class=responses", "div id=replies", "div class=thread", "section", "div", "div", "ul", "div class=feedback"]
_FOOT = ["footer", "div class=footer", "div id=footer", "div class=copyright", "div class=legal"]
_MAIN = ["article", "article", "main", "div class=content", "div class=post", "div id=article", "div class=entry-content", "section",
         "div", "div", "div"]


def _sentence(rng: random.Random, words: int) -> str:
    text = " ".join("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))
    return text.capitalize() + rng.choice(["."] * 8 + ["!", "?"])


def _text(rng: random.Random, sentences: int) -> str:
    return " ".join(_sentence(rng, rng.randint(1, 18)) for _ in range(sentences))


def _wrap(opening: str, inner: str, label: str | None = None) -> str:
    tag, _, names = opening.partition(" ")
    mark = f' data-label="{label}"' if label else ""
    return f"<{tag}{' ' + names if names else ''}{mark}>{inner}</{tag}>"


def _links(rng: random.Random) -> str:
    items = "".join(f'<li><a href="/">{_sentence(rng, rng.randint(1, 3))[:-1]}</a></li>' for _ in range(rng.randint(2, 8)))
    return f"<ul>{items}</ul>"


def _short(rng: random.Random) -> str:
    inner = _text(rng, rng.randint(1, 3))
    return rng.choice([inner, f"<p>{inner}</p>", f"<h3>{_sentence(rng, 2)[:-1]}</h3><p>{inner}</p>", _links(rng)])


def _comments(rng: random.Random) -> str:
    """Comments of one site: all look alike, but sites differ, and many give no element a telling name."""
    name = rng.choice(["div class=comment", "li class=comment", "div class=reply", "article class=response", "div class=post", "li", "div", "div",
                       "article", "section", "blockquote"])
    author = rng.choice(["<b>{}</b>", "<b>{}</b>", "<p>{} says:</p>", "<h4>{}</h4>", "<div>{} wrote 3 hours ago</div>", "<span>{}</span>, 12 May<br>",
                         "<p><a href=/>{}</a> posted:</p>", ""])
    answer = rng.choice(["", "", "<a href=/>Reply</a>", "<div><a href=/>Reply</a></div>", "<p><a href=/>Reply</a> <a href=/>Report</a></p>"])
    paragraph = rng.choice(["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}"])
    items = [_wrap(name, author.format(_sentence(rng, rng.randint(1, 2))[:-1]) + paragraph.format(_text(rng, rng.randint(1, 7))) + answer)
             for _ in range(rng.randint(1, 6))]
    title = rng.choice(["Comments", "{} comments", "Comments ({})", "{} responses", "Discussion", "{} replies", "Leave a reply", "Reader comments"])
    bare = " " not in name and not author and not answer
    heading = f"<h{(level := rng.randint(2, 4))}>{title.format(rng.randint(1, 99))}</h{level}>" if bare or rng.random() < 0.7 else ""
    return heading + "".join(items)


def _body(rng: random.Random) -> str:
    parts = [f"<h1>{_sentence(rng, rng.randint(2, 10))[:-1]}</h1>"] if rng.random() < 0.85 else []
    for _ in range(rng.randint(1, 9)):
        text = _text(rng, rng.randint(1, 8))
        if rng.random() < 0.3:
            text = _sentence(rng, rng.randint(1, 5))[:rng.choice([-1, None])]
        parts.append(rng.choice([f"<p>{text}</p>"] * 8 + [
            f"<p><b>{text}<br>", f"<p>{text}", f"<h2>{_sentence(rng, 3)[:-1]}</h2><p>{text}</p>", f"<blockquote>{text}</blockquote>",
            f"<ul><li>{text}</li><li>{_sentence(rng, 5)}</li></ul>", f"<pre>{text}</pre>", f"<div>{text}</div>",
            f"<table><tr><td>{_sentence(rng, 2)[:-1]}</td><td>{rng.randint(1, 999)}</td></tr></table>",
            f'<p>{text} <a href="/">{_sentence(rng, 2)[:-1]}</a> {text}</p>', f"<figure><figcaption>{_sentence(rng, 6)}</figcaption></figure>"]))
        if rng.random() < 0.12:
            parts.append(_wrap(rng.choice(_ADVERT + _SIDE + _NOTICE), _short(rng), "drop"))
    return "".join(parts)


def labelled_pages(count: int = 500, seed: int = 5) -> list[str]:
    """``count`` different pages; the same seed gives the same pages."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        before = [_wrap(rng.choice(kind), _links(rng) if kind is _MENU else _short(rng), "drop")
                  for kind in (_TOP, _MENU, _NOTICE, _ADVERT) if rng.random() < 0.6]
        form = "<form><label>" + _sentence(rng, 2) + "</label><button>" + _sentence(rng, 1)[:-1] + "</button></form>"
        after = [_wrap(rng.choice(kind), _comments(rng) if kind is _COMMENTS else _short(rng), "drop")
                 for kind in (_SIDE, _ADVERT, _COMMENTS) if rng.random() < 0.45]
        if rng.random() < 0.3:
            (before if rng.random() < 0.3 else after).append(_wrap("div", form, "drop"))
        if rng.random() < 0.85:
            after.append(_wrap(rng.choice(_FOOT), rng.choice(["&copy; ", "", ""]) + _sentence(rng, rng.randint(2, 14)), "drop"))
        rng.shuffle(before)
        inner = _body(rng)
        if rng.random() < 0.2:
            inner += _wrap(rng.choice(_COMMENTS), _comments(rng), "drop")
        main = _wrap(rng.choice(_MAIN), inner, "keep")
        pages.append("<html><body>" + "".join([*before, main, *after]) + "</body></html>")
    return pages
