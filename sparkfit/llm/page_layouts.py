"""Labelled pages from which the main-text extractor learns.

Their texts are invented; what counts is how pages are built. Each page puts an article
among menus, headers, footers, sidebars, notices, adverts, forms and comments, with the
element and class names that such parts usually have, or with names that say nothing.
"""

import random
from html import escape

# Usual elements and class names of each part of a page.
PARTS = {
    "menu": ("nav div ul", "nav navbar menu main-menu navigation top-nav breadcrumbs pagination tabs toc"),
    "header": ("header div", "header site-header masthead top-bar branding page-header logo banner-top"),
    "footer": ("footer div", "footer site-footer colophon bottom-bar page-footer copyright legal imprint"),
    "sidebar": (
        "aside div section",
        "sidebar side-bar widget widget-area related related-posts recommended popular trending secondary more-stories see-also",
    ),
    "notice": (
        "div section aside p",
        "cookie-notice cookies cookie-banner consent gdpr notice alert popup modal overlay announcement paywall privacy message",
    ),
    "advert": ("div aside ins section p", "ad ads advert advertisement ad-slot adsbox sponsored sponsor promo promotion banner commercial"),
    "form": ("form div section", "search search-form newsletter subscribe subscription signup sign-up login register contact-form"),
    "comments": ("section div ol", "comments comment-list comment-thread discussion replies responses disqus reader-comments reactions"),
    "share": ("div ul", "share share-bar social social-links sharing follow tools"),
}
ARTICLE = (
    "article-body entry-content post-content post-body story story-body content main-content article text body-text page-content"
    " post entry single-post articleBody article__content main prose markdown"
)
NEUTRAL = "wrapper container row col inner box page site layout grid section block clearfix"
# Parts that may also stand between the paragraphs of an article.
WITHIN = ("advert", "advert", "share", "form", "sidebar", "notice", "comments")
SYLLABLES = "an be ci do el fa gu hi in jo ka lu me no or pe qu ra si tu un ve wo xi za é ß ñ ö 世 ж".split()


class Writer:
    """Writes one page after another from a seeded source."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def phrase(self, least: int, most: int) -> str:
        words = ["".join(self.rng.choices(SYLLABLES, k=self.rng.randint(1, 4))) for _ in range(self.rng.randint(least, most))]
        return " ".join(words).capitalize()

    def prose(self, most: int = 8) -> str:
        most, longest = self.rng.randint(1, most), self.rng.choice([5, 12, 25])
        text = " ".join(self.phrase(1, longest) + self.rng.choice("...?!") for _ in range(self.rng.randint(1, most)))
        if self.rng.random() < 0.1:
            text += self.rng.choice([" © 2020", " #!%&*", " 12345 67", " a@b.example", " https://x.example/1?b=2&c", " &amp;"])
        return text

    def named(self, tag: str, names: str, inner: str, chance: float = 1) -> str:
        if self.rng.random() > chance:
            names = "".join(self.rng.choices("bcdfghjk0123456789", k=6)) if self.rng.random() < 0.5 else ""
        name = self.rng.choice(names.split() or [""])
        if name and self.rng.random() < 0.2:
            name += " " + self.rng.choice(NEUTRAL.split())
        attribute = f' {self.rng.choice(["class", "class", "id"])}="{name}"' if name else ""
        return f"<{tag}{attribute}>{inner}</{tag}>"

    def links(self, least: int, most: int) -> str:
        wrap = self.rng.choice(["<li>{}</li>", "<li>{}", "{} | ", "<div>{}</div>"])
        links = "".join(wrap.format(f'<a href="/{i}">{self.phrase(1, 4)}</a>') for i in range(self.rng.randint(least, most)))
        return f"<ul>{links}</ul>" if "<li>" in wrap else links

    def teasers(self) -> str:
        card = lambda: self.rng.choice(["<article>{}</article>", "<div>{}</div>", "{}"]).format(
            f'<h3><a href="/x">{self.phrase(2, 9)}</a></h3>' + f"<p>{self.prose(2)}</p>" * self.rng.randint(0, 1)
        )
        return f"<h2>{self.phrase(1, 3)}</h2>" + "".join(card() for _ in range(self.rng.randint(1, 5)))

    def part(self, kind: str) -> str:
        """One part that does not belong to the article."""
        tags, names = PARTS[kind]
        tag = self.rng.choice(tags.split())
        if kind == "menu":
            inner = self.links(3, 9)
        elif kind == "header":
            inner = self.rng.choice(['<a href="/">{}</a>', "<h1>{}</h1>", "<p>{}</p>", "{}"]).format(self.phrase(1, 3)) + f"<p>{self.phrase(2, 8)}</p>" * self.rng.randint(0, 1)
        elif kind == "footer":
            inner = self.rng.choice(["", self.links(2, 6)]) + f"&copy; {self.phrase(1, 4)} &middot; {self.prose(2)}"
        elif kind == "sidebar":
            inner = self.rng.choice([self.teasers(), self.links(2, 8), self.prose(3)])
        elif kind == "form":
            inner = f'<label>{self.phrase(1, 4)}</label><input name="q"><button>{self.phrase(1, 2)}</button>'
            inner = f"<p>{self.prose(2)}</p>" * self.rng.randint(0, 1) + inner
            inner = inner if tag == "form" else f"<form>{inner}</form>"
        elif kind == "comments":
            item = lambda: f"<{'li' if tag == 'ol' else 'div'}><b>{self.phrase(1, 2)}</b> <p>{self.prose(4)}</p>"
            inner = f"<h3>{self.phrase(1, 3)}</h3>" * (tag != "ol") + "".join(
                item() + ("</li>" if tag == "ol" else "</div>") for _ in range(self.rng.randint(1, 6))
            )
        elif kind == "share":
            inner = self.links(2, 5)
        elif tag == "p":
            inner = self.prose(2)  # a paragraph holds no other one
        else:
            inner = self.rng.choice([self.prose(2), f"<p>{self.prose(3)}</p>", f"<p>{self.prose(1)}</p><button>{self.phrase(1, 2)}</button>"])
        # Elements that say what they hold need no name; others have one nearly always.
        return self.named(tag, names, inner, 0.6 if tag in ("nav", "header", "footer", "aside", "form") else 0.97)

    def article(self) -> tuple[str, list[str]]:
        """Markup of an article with other parts in between, and its own blocks."""
        texts, pieces = [], []

        def add(tag: str, text: str) -> None:
            texts.append(text)
            shown = escape(text)
            if self.rng.random() < 0.2:
                shown = self.rng.choice(["<b>{}</b>", "<b>{}<br>", "<em>{}</em>", '{} <a href="/y">x</a>']).format(shown)
                texts[-1] += " x" * ("/y" in shown)
            closed = self.rng.random() < 0.9
            pieces.append(f"<{tag}>{shown}" + f"</{tag}>" * closed if tag else f"<hr>{shown}<hr>")

        if self.rng.random() < 0.8:
            add("h1", self.phrase(1, 12))
            if self.rng.random() < 0.3:
                pieces[-1] = f"<header>{pieces[-1]}</header>"
        for _ in range(self.rng.choice([1, 3, 6, 10, 15])):
            kind = self.rng.choice(["p"] * 12 + ["h2", "h3", "blockquote", "pre", "list", "table", "figure", "div", "", "", "", ""])
            if kind in ("list", "table", "figure"):
                outer, inner = {"list": ("ul", "li"), "table": ("table", "td"), "figure": ("figure", "figcaption")}[kind]
                first = len(pieces)
                for _ in range(self.rng.randint(1, 4)):
                    add(inner, self.rng.choice([self.phrase(1, 6), self.prose(2)]))
                pieces[first:] = [f"<{outer}>{''.join(pieces[first:])}</{outer}>"]
            else:
                is_short = kind in ("h2", "h3") or self.rng.random() < 0.3
                add(kind, self.phrase(1, 8) + self.rng.choice(["", "."]) if is_short else self.prose())
            if self.rng.random() < 0.2:
                pieces.append(self.part(self.rng.choice(WITHIN)))
        return "\n".join(pieces), texts

    def page(self) -> tuple[str, str]:
        """A page and its main text, one block a line."""
        article, texts = self.article()
        style = self.rng.random()
        if style < 0.3:
            article = self.named("article", ARTICLE, article, 0.4)
        elif style < 0.4:
            article = f"<main>{article}</main>"
        elif style > 0.5:
            article = self.named(self.rng.choice(["div", "div", "section", "td"]), ARTICLE, article, 0.85)
        if self.rng.random() < 0.3:
            article = f"<main>{article}</main>"
        some = lambda *kinds: [self.part(kind) for kind in kinds if self.rng.random() < 0.5]
        middle = [article, *some("share", "advert", "comments", "comments", "sidebar")]
        middle = some("sidebar", "advert") + middle if self.rng.random() < 0.3 else middle
        inside = "".join(middle)
        for _ in range(self.rng.randint(0, 2)):
            inside = self.named("div", NEUTRAL, inside)
        top = some("notice", "header", "menu", "form", "advert")
        bottom = some("sidebar", "menu", "footer", "footer", "notice")
        self.rng.shuffle(top)
        html = f"<html><head><title>{self.phrase(1, 9)}</title></head><body>{''.join(top)}{inside}{''.join(bottom)}</body></html>"
        return html, "\n".join(" ".join(t.split()) for t in texts)


def labelled_pages(pages: int = 1000, seed: int = 1) -> list[tuple[str, str]]:
    """``(html, main text)`` of invented pages; the same seed gives the same pages."""
    writer = Writer(seed)
    return [writer.page() for _ in range(pages)]
