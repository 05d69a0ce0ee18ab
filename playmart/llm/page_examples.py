"""Training examples for the block classifier that need no manual labelling.

Pages that mark up their main content are labelled from that markup. Because a few templates may dominate a crawl, their
text is also placed in random synthetic layouts, where every block's label is known even without semantic markup.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import escape
from random import Random

from playmart.llm.markup import Page

Example = tuple[Page, list[bool]]

# Tags and class, id and role tokens commonly used to identify page sections.
LANDMARKS = ("<article>", "<main>")
CONTENT_NAMES = "article main content post entry story body text".split()
NEUTRAL_NAMES = "container wrapper page inner row col box section".split()
BOILERPLATE_MARKUP = {
    "menu": "<nav> <menu> nav navbar navigation menu breadcrumb breadcrumbs pagination pager tags share social".split(),
    "header": "<header> header masthead topbar banner".split(),
    "footer": "<footer> footer copyright contentinfo legal".split(),
    "sidebar": "<aside> aside sidebar side widget related recommended popular complementary".split(),
    "notice": "<dialog> notice cookie cookies consent gdpr alert modal popup dialog disclaimer hidden".split(),
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo".split(),
    "form": "<form> <button> <select> <label> <svg> form search login signup subscribe newsletter".split(),
    "comments": "comment comments reply replies discussion disqus respond".split(),
}
KNOWN_MARKUP_TOKENS = (
    *LANDMARKS,
    *CONTENT_NAMES,
    *(token for tokens in BOILERPLATE_MARKUP.values() for token in tokens),
)

_IN_LANDMARK, _IN_FURNITURE = 1, 2
_ROLES = dict.fromkeys(LANDMARKS, _IN_LANDMARK) | {
    token: _IN_FURNITURE for tokens in BOILERPLATE_MARKUP.values() for token in tokens
}


def self_labelled(page: Page) -> Example | None:
    """Label blocks inside a landmark and outside all boilerplate as content. Return None if there are none."""
    labels = [roles == _IN_LANDMARK for roles in page.inherited(_ROLES)]
    return (page, labels) if any(labels) else None


class SyntheticPageGenerator:
    """Generates random labelled pages whose blocks are spans of the given words."""

    def __init__(self, words: Sequence[str], rng: Random):
        self._words = [escape(word) for word in words] or ["text"]
        self._random = rng

    def draw(self) -> Example:
        rng = self._random
        if rng.random() < 0.05:
            fragment = Page(
                rng.choice(["", "<html><body>"])
                + rng.choice([self._text(200), self._paragraph()])
            )
            return fragment, [True] * len(fragment.blocks)
        semantic_markup = rng.random() < 0.85
        before = self._furniture(
            ["header", "menu", "menu", "notice", "advert", "form", "sidebar"],
            4,
            semantic_markup,
        )
        after = self._furniture(
            ["comments", "sidebar", "menu", "advert", "form", "notice", "footer"],
            4,
            semantic_markup,
        )
        body = [(self._heading(1), True)] * (rng.random() < 0.7)
        for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 14])):
            body.append((self._paragraph(), True))
            if semantic_markup and rng.random() < 0.2:
                body += self._furniture(list(BOILERPLATE_MARKUP), 1, semantic_markup)
        containers = (
            [*LANDMARKS * 4, *CONTENT_NAMES, None, None]
            if semantic_markup
            else [None, "<div>", *NEUTRAL_NAMES]
        )
        for container in rng.choices(containers, k=rng.choice([1, 1, 2, 3])):
            body = self._wrapped(body, container)
        parts = [*before, *body, *after]
        parts = self._wrapped(
            parts, rng.choice([None, None, None, "<div>", rng.choice(NEUTRAL_NAMES)])
        )
        if rng.random() < 0.8:
            parts = self._wrapped(self._wrapped(parts, "<body>"), "<html>")
        labels = [label for html, label in parts for _ in Page(html).blocks]
        return Page("".join(html for html, _ in parts)), labels

    def _furniture(
        self, kinds: list[str], max_sections: int, semantic_markup: bool
    ) -> list[tuple[str, bool]]:
        """Generate boilerplate. Without semantic markup, use only kinds recognisable by their links and position."""
        parts = []
        for kind in self._random.choices(
            kinds, k=self._random.randint(0, max_sections)
        ):
            if semantic_markup:
                make_html = self._random.choice(
                    [self._links, self._teasers, self._remark, self._paragraph]
                )
                # Comments and teasers are often marked up as nested articles.
                inner = self._random.choice(
                    [None, None, None, "<article>", self._random.choice(CONTENT_NAMES)]
                )
                parts += self._wrapped(
                    self._wrapped([(make_html(), False)], inner),
                    self._random.choice(BOILERPLATE_MARKUP[kind]),
                )
            elif make_html := {
                "menu": self._links,
                "sidebar": self._teasers,
                "footer": self._remark,
            }.get(kind):
                parts += self._wrapped([(make_html(), False)], "<div>")
        return parts

    def _wrapped(
        self, parts: list[tuple[str, bool]], token: str | None
    ) -> list[tuple[str, bool]]:
        if token is None:
            return parts
        tag = (
            token.strip("<>")
            if token.startswith("<")
            else self._random.choice(["div", "div", "section"])
        )
        class_names = [] if token.startswith("<") else [token]
        if self._random.random() < 0.2:
            class_names.append(self._random.choice(CONTENT_NAMES + NEUTRAL_NAMES))
        return [
            (f'<{tag} class="{"-".join(class_names)}">', False),
            *parts,
            (f"</{tag}>", False),
        ]

    def _paragraph(self) -> str:
        rng, sample = self._random, self._random.random()
        if sample < 0.1:
            return self._heading(rng.randint(2, 4))
        if sample < 0.18:
            tag = rng.choice(["ul", "ol"])
            return f"<{tag}>{''.join(f'<li>{self._text(20)}</li>' for _ in range(rng.randint(1, 4)))}</{tag}>"
        if sample < 0.22:
            return f"<table><tr><th>{self._text(3)}</th><td>{self._text(8)}</td></tr></table>"
        if sample < 0.26:
            return f"{self._text(200)}<hr>"
        link = f" <a>{self._text(4)}</a> {self._text(30)}" * (rng.random() < 0.2)
        tag = (
            "p"
            if sample < 0.9
            else rng.choice(["div", "section", "blockquote", "pre", "figcaption", "dd"])
        )
        return f"<{tag}>{self._text(200)}{link}</{tag}>"

    def _heading(self, level: int) -> str:
        return f"<h{level}>{self._text(12)}</h{level}>"

    def _links(self) -> str:
        links = [f"<a>{self._text(3)}</a>" for _ in range(self._random.randint(1, 6))]
        if self._random.random() < 0.3:
            return f"<div>{' '.join(links)}</div>"
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _teasers(self) -> str:
        return self._heading(self._random.randint(1, 4)) + self._links()

    def _remark(self) -> str:
        return self._text(25) + f" <a>{self._text(3)}</a>" * self._random.randint(0, 1)

    def _text(self, max_words: int) -> str:
        """Return a random span of words with a log-uniform length."""
        start = self._random.randrange(len(self._words))
        length = round(max_words ** self._random.random())
        return " ".join(
            self._words[(start + offset) % len(self._words)] for offset in range(length)
        )
