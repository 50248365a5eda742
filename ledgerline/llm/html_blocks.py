"""The leaf blocks of an HTML page: runs of text between block-level tags."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# Elements whose content is never page text.
_OPAQUE = "script|style|noscript|template|svg|iframe|object|title|textarea|select|math|canvas"
_ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+"
# Only svg and math can close themselves; HTML ignores the slash in other opaque tags.
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/]){_ATTRIBUTES}(?<=/)>"
    rf"|<(?P<opaque>{_OPAQUE})(?=[\s/>])[^>]*>.*?(?:</(?P=opaque)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>{_ATTRIBUTES})>"
    r"|<[/!?a-z][^>]*(?:>|\Z)", re.I | re.S)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_SINGLE = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Blocks that end an open block of the same kind, as their closing tags may be left out.
_ITEMS = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())
_NAMES = re.compile(r"\b(class|id|role|data-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PARTS = re.compile(r"[a-z]+")


@dataclass(frozen=True)
class _Open:
    """An open element with all that it inherits; equal sets are shared, so deep nesting costs little."""

    tag: str
    tags: frozenset[str] = frozenset()
    names: frozenset[str] = frozenset()
    label: str | None = None

    def child(self, tag: str, names: frozenset[str], label: str | None) -> "_Open":
        return _Open(tag, self.tags if tag in self.tags else self.tags | {tag},
                     self.names if names <= self.names else self.names | names, label or self.label)


@dataclass(frozen=True)
class Block:
    """``text`` with single spaces, its parent's tag, the tags and name parts of its ancestors, and its share of linked characters."""

    text: str
    parent: str
    tags: frozenset[str]
    names: frozenset[str]
    linked: float
    label: str | None


def _names(attributes: str) -> tuple[frozenset[str], str | None]:
    found, label = set(), None
    for kind, *values in _NAMES.findall(attributes):
        value = "".join(values).lower()
        if kind.lower() == "data-label":
            label = value
        else:
            found.update(_PARTS.findall(value))
    return frozenset(found), label


def leaf_blocks(page: str) -> list[Block]:
    """All blocks with text, in page order. Tags may be unclosed or cut off; ``data-label`` is inherited."""
    blocks: list[Block] = []
    stack = [_Open("")]
    open_tags: Counter[str] = Counter()
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            top = stack[-1]
            blocks.append(Block(text, top.tag, top.tags, top.names, min(1.0, linked / len(text)), top.label))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if in_link:
            linked += len(text)

    for match in _MARKUP.finditer(page):
        if match.start() > at:
            add(page[at:match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if tag == "a":
            in_link = not match["close"]
        elif tag == "br":
            parts.append(" ")
        elif tag and tag not in _INLINE:
            flush()
            in_link = False
            if match["close"]:
                while open_tags[tag]:
                    closed = stack.pop().tag
                    open_tags[closed] -= 1
                    if closed == tag:
                        break
            elif tag not in _SINGLE:
                last = stack[-1].tag
                if last in _ITEMS and (last in ("p", tag) or tag[0] == "h" and tag[1:].isdigit()):
                    open_tags[stack.pop().tag] -= 1
                open_tags[tag] += 1
                stack.append(stack[-1].child(tag, *(_names(match["rest"]) if match["rest"] else (frozenset(), None))))
    if at < len(page):
        add(page[at:])
    flush()
    return blocks
