"""Splitting a page into its leaf blocks of text, each with what surrounds it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("title script style template noscript head svg math iframe object textarea select button".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr br".split())
#: Elements that end when another of the same row begins.
CLOSED_BY = {"p": frozenset("p h1 h2 h3 h4 h5 h6 div ul ol table section article aside nav header footer form "
                            "blockquote pre main figure hr".split()),
             "li": frozenset(["li"]), "td": frozenset("td th tr".split()), "th": frozenset("td th tr".split()),
             "tr": frozenset(["tr"]), "dt": frozenset("dt dd".split()), "dd": frozenset("dt dd".split()),
             "option": frozenset(["option"])}
NAME = re.compile(r"[a-z]+")


#: Elements that can stand in a page's head; any other one begins the body, whether or not the head was closed.
IN_HEAD = frozenset("head title base link meta script style noscript template".split())


class _Blocks(HTMLParser):
    """Keeps the open elements and, beside them, what each of their blocks needs to know, so depth costs nothing."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.places: dict[str, list[int]] = {}  # where each element's open tags stand
        self.outer: list[int] = []  # where open tags stand that are not inline
        self.unseen = 0
        self.names: dict[str, int] = {}  # names of the open tags that are not inline, in order, with how often they occur
        self.text: list[str] = []
        self.linked = 0
        self.around: tuple[str, ...] = ()
        self.blocks: list[tuple[str, int, tuple[str, ...]]] = []

    def end_block(self) -> None:
        if self.text and (text := " ".join("".join(self.text).split())):
            self.blocks.append((text, self.linked, self.around))
        self.text, self.linked = [], 0

    def enter(self, tag: str, names: tuple[str, ...]) -> None:
        self.places.setdefault(tag, []).append(len(self.open))
        self.unseen += tag in UNSEEN
        if tag not in INLINE:
            self.outer.append(len(self.open))
            for name in names:
                self.names[name] = self.names.get(name, 0) + 1
        self.open.append((tag, names))

    def leave(self, place: int) -> None:
        """Close the element at this place and all inside it."""
        while len(self.open) > place:
            tag, names = self.open.pop()
            self.places[tag].pop()
            self.unseen -= tag in UNSEEN
            if tag not in INLINE:
                self.outer.pop()
                for name in names:
                    self.names[name] -= 1
                    if not self.names[name]:
                        del self.names[name]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD and self.places.get("head") and self.open[-1][0] == "head":
            self.leave(self.places["head"][0])
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_block()
            if self.outer and tag in CLOSED_BY.get(self.open[self.outer[-1]][0], ()):
                self.leave(self.outer[-1])
        if tag not in VOID:
            names = {f"{k}:{w}" for k, v in attrs if v and k in ("class", "id", "role") for w in NAME.findall(v.lower())}
            self.enter(tag, (f"in:{tag}", *sorted(x.partition(":")[2] for x in names)))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.places.get(tag):
            self.leave(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if self.places.get("head") and self.open[-1][0] == "head" and data.strip():
            self.leave(self.places["head"][0])
        if not self.unseen:
            if not self.text:
                self.around = tuple(self.names)
            self.text.append(data)
            if self.places.get("a"):
                self.linked += len(data.strip())


def leaf_blocks(html: str | None) -> list[tuple[str, int, tuple[str, ...]]]:
    """(text, characters in links, ancestors' tags and names) of each block with text, in page order.

    White space inside a block is one space. Scripts, styles and the page's head hold no blocks.
    """
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    return page.blocks


def block_features(blocks: list[tuple[str, int, tuple[str, ...]]]) -> Iterator[list[str]]:
    """The features of each block: its surroundings and the shape of its text."""
    for text, linked, around in blocks:
        words = text.count(" ") + 1
        yield [*dict.fromkeys(around), f"words:{min(words.bit_length(), 6)}", f"links:{2 * linked // len(text)}",
               f"stop:{text[-1] in '.!?:;'}", f"mark:{'©' in text or '|' in text}"]
