"""Made-up pages with known main blocks, from which the block labeller learns.

Pages combine layouts that sites commonly use: the article in ``article``,
``main`` or a named ``div``; menus, banners, notices, sidebars, adverts,
forms, related links, reader comments and footers around or inside it.
"""

from __future__ import annotations

import random

SYLLABLES = "ba con der el fi ga her in ju ka lo mi nen os pra qui ro sta ter un ver wa xi ya zu th and".split()

#: Openings of elements around boilerplate, with words that tend to stand in them.
AROUND = {
    "menu": (["<nav>", "<nav class='menu'>", "<div class='navigation'>", "<ul class='nav'>", "<div id='menu'>",
              "<div class='breadcrumb'>", "<div role='navigation'>", "<div class='topbar'>", "<div class='navbar'>"],
             "home about contact products news blog login"),
    "header": (["<header>", "<div id='header'>", "<div class='site-header'>", "<div class='masthead'>",
                "<div class='logo'>"], "welcome official site"),
    "footer": (["<footer>", "<div id='footer'>", "<div class='site-footer'>", "<div class='copyright'>",
                "<footer class='footer'>"], "&copy; copyright privacy terms rights reserved &middot;"),
    "sidebar": (["<aside>", "<div class='sidebar'>", "<div id='sidebar'>", "<div class='widget'>",
                 "<aside class='side'>", "<div class='related'>", "<div class='recommended'>", "<div class='popular'>"],
                "related popular latest more"),
    "advert": (["<div class='ad'>", "<div class='ads'>", "<div class='advert'>", "<div class='advertisement'>",
                "<div class='sponsored'>", "<div class='promo'>", "<div class='banner'>", "<aside class='ad'>",
                "<section class='ad'>", "<div id='ad'>"], "sponsored buy offer now"),
    "notice": (["<div class='cookie'>", "<div class='cookie-notice'>", "<div class='consent'>", "<div class='notice'>",
                "<div class='alert'>", "<div role='alert'>", "<div class='popup'>", "<div class='modal'>"],
               "cookies accept consent settings"),
    "form": (["<form>", "<form class='search'>", "<div class='newsletter'>", "<div class='subscribe'>",
              "<form id='login'>", "<div class='signup'>"], "subscribe search email submit"),
    "comments": (["<div class='comments'>", "<section class='comments'>", "<div id='comments'>", "<ol class='comment'>",
                  "<div class='comment'>", "<section id='comments'>", "<div class='replies'>", "<div class='discussion'>",
                  "<article class='comment'>", "<div id='disqus'>"], "reply wrote comment likes"),
    "share": (["<div class='share'>", "<div class='social'>", "<ul class='tags'>"], "share tweet follow"),
}
ARTICLE = ["<article>", "<article>", "<article>", "<article class='post'>", "<main>", "<main id='content'>", "<div class='content'>",
           "<div id='content'>", "<div class='article'>", "<div class='post'>", "<div class='entry-content'>",
           "<div class='story'>", "<section class='article-body'>", "<main><article>", "<div class='main'><article>",
           "<main><div class='text'>", "<div id='main'>", "<article itemprop='articleBody'>",
           "<div>", "<div>", "<div>", "<div><div>", "<table><tr><td>", "<table><tbody><tr><td valign='top'>"]


def _closing(opening: str) -> str:
    return "".join(f"</{tag.split('>')[0].split(' ')[0]}>" for tag in reversed(opening.split("<")[1:]))


class _Page:
    def __init__(self, seed: int) -> None:
        self.pick = random.Random(seed)
        self.html: list[str] = []
        self.main: list[bool] = []

    def words(self, least: int, most: int, extra: str = "") -> str:
        pick = self.pick
        made = ["".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(pick.randint(least, most))]
        made += pick.sample(extra.split(), min(len(extra.split()), pick.randint(0, 2))) if extra else []
        return " ".join(made).capitalize() + pick.choice(["", ".", "."])

    def block(self, opening: str, text: str, main: bool) -> None:
        self.html.append(opening + text + _closing(opening))
        self.main.append(main)

    def around(self, kind: str) -> None:
        openings, extra = AROUND[kind]
        opening = self.pick.choice(openings)
        self.html.append(opening)
        shape = self.pick.random()
        if kind in ("menu", "share") or shape < 0.3:
            for _ in range(self.pick.randint(1, 7)):
                self.block("<li>", f"<a href='/x'>{self.words(1, 3, extra)}</a>", False)
        elif shape < 0.6:
            self.block("", self.words(2, 25, extra), False)
        else:
            if self.pick.random() < 0.4:
                self.block(self.pick.choice(["<h2>", "<h3>", "<h4>"]), self.words(1, 5, extra), False)
            for _ in range(self.pick.randint(1, 5)):
                most = self.pick.choice([20, 60, 150])
                self.block(self.pick.choice(["<p>", "<p>", "<div>"]), self.words(3, most, extra), False)
        self.html.append(_closing(opening))

    def entries(self, opening: str) -> None:
        """A list of the article, with short or long entries."""
        self.html.append(opening)
        most = self.pick.choice([3, 15, 40])
        for _ in range(self.pick.randint(1, 8)):
            tag = self.pick.choice(["<dt>", "<dd>"]) if opening == "<dl>" else self.pick.choice(["<li>", "<li>", "<li><p>"])
            text = self.words(1, most)
            self.block(tag, f"<a href='/x'>{text}</a>" if self.pick.random() < 0.1 else text, True)
        self.html.append(_closing(opening))

    def table(self) -> None:
        """A table of the article, with or without header cells."""
        self.html.append("<table>")
        columns, headed = self.pick.randint(1, 4), self.pick.random() < 0.7
        for row in range(self.pick.randint(1, 5)):
            self.html.append("<tr>")
            for _ in range(columns):
                self.block("<th>" if headed and row == 0 else "<td>", self.words(1, 6), True)
            self.html.append("</tr>")
        self.html.append("</table>")

    def article(self) -> None:
        opening = self.pick.choice(ARTICLE)
        self.html.append(opening)
        if self.pick.random() < 0.8:
            self.block("<h1>", self.words(1, 14), True)
        for _ in range(self.pick.choice([1, 1, 2, 3, 5, 8, 14, 22])):
            shape = self.pick.random()
            if shape < 0.08:
                self.around(self.pick.choice(["advert", "sidebar", "share", "form", "notice"]))
            elif shape < 0.16:
                self.block(self.pick.choice(["<h2>", "<h3>"]), self.words(1, 8), True)
            elif shape < 0.24:
                self.entries(self.pick.choice(["<ul>", "<ol>", "<dl>"]))
            elif shape < 0.28:
                self.table()
            elif shape < 0.32:
                self.block(self.pick.choice(["<blockquote>", "<pre>", "<figcaption>", "<blockquote><p>", "<div>"]),
                           self.words(2, 40), True)
            else:
                text = self.words(*self.pick.choice([(1, 3), (3, 15), (10, 80), (10, 80), (60, 400)]))
                self.block("<p>", f"<a href='/x'>{text}</a>" if self.pick.random() < 0.05 else text, True)
        if self.pick.random() < 0.15:
            self.around("comments")
        self.html.append(_closing(opening))


def sample_page(seed: int) -> tuple[str, list[bool]]:
    """A page's markup, and for each of its blocks whether it belongs to the main text."""
    page = _Page(seed)
    page.html.append("<html><head>")
    page.block("<title>", page.words(1, 12), False)
    page.html.append("</head><body>")
    before = page.pick.sample(["menu", "header", "notice", "advert", "form", "sidebar"], page.pick.randint(0, 4))
    after = page.pick.sample(["comments", "sidebar", "advert", "share", "form", "menu", "notice"],
                             page.pick.randint(0, 4))
    for kind in before:
        page.around(kind)
    page.article()
    for kind in [*after, *(["footer"] if page.pick.random() < 0.9 else [])]:
        page.around(kind)
    page.html.append("</body></html>")
    return "".join(page.html), page.main
