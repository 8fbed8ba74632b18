"""Made-up web pages whose main text is known, for learning to find it.

A page is put together at random from the parts that real pages have: an
article, and around or inside it menus, page headers, sidebars, notices,
adverts, forms, reader comments and footers, in the usual ways of marking them
up.  All words are random letters, so that only the layout can be learned.
"""

from __future__ import annotations

import random

#: Opening tags that pages use around each part.
ARTICLE = [
    "<article>", "<article>", "<article>", "<main>", '<div class="content">', '<div id="content">', '<div class="entry-content">', '<div class="post">', '<div class="story-text">',
    '<section class="article-body">', '<div itemprop="articleBody">', "<div>", "<section>", "<td>", "",
]
MENU = ["<nav>", "<nav>", '<nav class="navbar">', '<div class="menu">', '<div id="nav">', '<div role="navigation">', '<div class="breadcrumbs">', '<div class="pagination">', "<div>"]
HEADER = ["<header>", '<header class="top">', '<div class="header">', '<div id="masthead">', '<div class="site-banner">']
FOOTER = ["<footer>", "<footer>", '<div class="footer">', '<div id="footer">', '<div class="copyright">', '<div role="contentinfo" class="site-footer">']
SIDEBAR = ["<aside>", '<aside class="widget">', '<div class="sidebar">', '<div id="side-column">', '<div class="related">', '<div class="recommended">']
NOTICE = ['<div class="cookie-notice">', '<div id="cookies">', '<div class="alert">', '<div role="alert">', '<div class="newsletter-popup">', '<p class="notice">', '<section class="consent">']
ADVERT = ['<div class="ad">', '<div class="ad">', '<div class="ads">', '<div class="advertisement">', '<ins class="adsbygoogle">', '<div class="sponsored">', '<aside class="promo">', '<p class="ad">', '<span class="ad">']
FORM = ["<form>", '<form class="search">', '<div class="newsletter">', '<form id="login">', '<div class="contact-form">']
COMMENTS = ['<section class="comments">', '<div id="comments">', '<ol class="commentlist">', '<div class="discussion">', '<section id="responses">', '<div class="comment">', '<ul class="replies">']
SHARE = ['<div class="share">', '<ul class="social">', '<div class="tags">']


class _Maker:
    def __init__(self, seed: int) -> None:
        self.pick = random.Random(seed)
        self.main: set[str] = set()
        #: Some pages leave out the end tags that browsers supply.
        self.careless = self.pick.random() < 0.3

    def words(self, least: int, most: int) -> str:
        pick = self.pick
        return " ".join("".join(pick.choices("abcdefghilmnoprstuvé", k=pick.randint(1, 11))) for _ in range(pick.randint(least, most)))

    def prose(self, sentences: int) -> str:
        out = []
        for _ in range(sentences):
            text = self.words(1, 14).capitalize()
            out.append((text.replace(" ", ", ", 1) if self.pick.random() < 0.5 else text) + self.pick.choice("...!?"))
        return " ".join(out)

    def inside(self, opening: str, content: str) -> str:
        tag = opening[1:].split(">")[0].split(" ")[0]
        return f"{opening}{content}</{tag}>" if tag else content

    def own(self, text: str) -> str:
        self.main.add(text)
        return text

    def links(self) -> str:
        items = [f'<a href="/{i}">{self.words(1, self.pick.choice([1, 2, 6]))}</a>' for i in range(self.pick.randint(2, 12))]
        if self.pick.random() < 0.75:
            return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>"
        return self.pick.choice([" ", " | ", "<br>"]).join(items)

    def oddments(self) -> str:
        """Lists of words, figures and the like, which articles hold as well."""
        return self.pick.choice([" | ", " ", " / ", ": "]).join(self.pick.choice([self.words(1, 2), str(self.pick.randint(0, 9999))]) for _ in range(self.pick.randint(1, 20)))

    def block(self) -> str:
        """A block of the article."""
        pick, kind = self.pick, self.pick.random()
        end = "" if self.careless and pick.random() < 0.5 else "</p>"
        if kind < 0.72:
            text = self.own(self.prose(pick.choice([1, 1, 2, 4, 8])) if pick.random() < 0.9 else self.oddments())
            if pick.random() < 0.2:
                text = f'<b>{text}' + ("<br>" if self.careless else "</b>")
            elif pick.random() < 0.2:
                text += f' <a href="#">{self.own(self.words(1, 3))}</a> ' + self.own(self.words(1, 5) + ".")
            return f"<p>{text}{end}"
        if kind < 0.82:
            return f"<h2>{self.own(self.words(1, 8))}</h2>"
        if kind < 0.9:
            return "<ul>" + "".join(f"<li>{self.own(self.prose(1))}</li>" for _ in range(pick.randint(1, 5))) + "</ul>"
        if kind < 0.94:
            return self.inside(pick.choice(["<blockquote>", "<pre>", "<figcaption>"]), self.own(self.prose(2)))
        if kind < 0.97:
            return "<table>" + "".join(f"<tr><td>{self.own(self.words(1, 3))}</td><td>{self.own(self.words(1, 3))}</td></tr>" for _ in range(3)) + "</table>"
        return self.own(self.prose(2))

    def extra(self, openings: list[str]) -> str:
        """A part that isn't the article's."""
        pick = self.pick
        opening = pick.choice(openings)
        if openings in (MENU, SHARE):
            content = self.links()
        elif openings is COMMENTS:
            item = "li" if opening[:3] in ("<ol", "<ul") else "div"
            content = "".join(f"<{item}><b>{self.words(1, 2)}</b><p>{self.prose(pick.choice([1, 2, 4]))}</p></{item}>" for _ in range(pick.randint(1, 6)))
            content = ("" if item == "li" else f"<h3>{self.words(1, 3)}</h3>") + content
        elif openings is FORM:
            content = f'<label>{self.words(1, 3)}</label><input name="q"><p>{self.words(1, 9)}</p><button>{self.words(1, 2)}</button>'
        elif openings is SIDEBAR:
            content = f"<h3>{self.words(1, 4)}</h3>" + (self.links() if pick.random() < 0.6 else f"<p>{self.prose(pick.choice([1, 3]))}</p>")
        elif openings is HEADER:
            content = pick.choice([f"<h1>{self.words(1, 3)}</h1><p>{self.words(2, 7)}</p>", self.words(1, 4), f'<a href="/">{self.words(1, 3)}</a>{self.links()}'])
        elif openings is FOOTER:
            content = pick.choice([f"&copy; {self.words(1, 3)} &middot; {self.prose(1)}", f"<p>{self.prose(1)}</p>", self.links() + f"<p>{self.words(2, 6)}</p>"])
        elif opening.startswith(("<p", "<span")):
            content = pick.choice([self.prose(pick.choice([1, 2])), f'<a href="/x">{self.words(1, 8)}</a>'])
        else:
            content = pick.choice([self.prose(pick.choice([1, 2, 4])), f"<p>{self.prose(1)}</p>", f'<a href="/x">{self.words(1, 8)}</a>', f"<p>{self.prose(2)}</p><button>{self.words(1, 2)}</button>"])
        return self.inside(opening, content)

    def some(self, chances: list[tuple[list[str], float]]) -> list[str]:
        return [self.extra(part) for part, chance in chances if self.pick.random() < chance]

    def page(self) -> str:
        pick = self.pick
        blocks = [self.block() for _ in range(pick.choice([0, 1, 1, 2, 3, 5, 9, 15]))]
        if pick.random() < 0.85:
            blocks.insert(0, f"<h1>{self.own(self.words(1, 14))}</h1>")
        for part in self.some([(ADVERT, 0.2), (SHARE, 0.15), (NOTICE, 0.05), (FORM, 0.05)]):
            blocks.insert(pick.randint(1, len(blocks)) if blocks else 0, part)
        if pick.random() < 0.1:
            blocks.append(self.extra(COMMENTS))
        article = self.inside(pick.choice(ARTICLE), "".join(blocks))
        if pick.random() < 0.05:
            return article
        before = self.some([(NOTICE, 0.2), (HEADER, 0.4), (MENU, 0.8), (ADVERT, 0.4), (FORM, 0.15), (SIDEBAR, 0.15)])
        after = self.some([(SHARE, 0.1), (COMMENTS, 0.35), (SIDEBAR, 0.3), (ADVERT, 0.2), (NOTICE, 0.1), (FORM, 0.15), (FOOTER, 0.85)])
        if pick.random() < 0.3:
            article = self.inside(pick.choice(["<div>", '<div class="wrap">', '<div id="page">']), article + (after.pop(0) if after else ""))
        return f"<html><head><title>{self.words(1, 9)}</title></head><body>{''.join(before)}{article}{''.join(after)}</body></html>"


def labelled_page(number: int) -> tuple[str, set[str]]:
    """The page of this number, and the runs of text that belong to its article."""
    maker = _Maker(number)
    return maker.page(), maker.main
