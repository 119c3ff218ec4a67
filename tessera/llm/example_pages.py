"""Labelled web pages for training the main-text extractor.

The pages are made up: common layouts filled with invented words.  What a page says carries no
information, so a model trained on them learns from structure and from stock phrases only.
"""

from __future__ import annotations

import random

STOCK = {
    "nav": ["Home", "About us", "Contact", "Menu", "Products", "Blog", "News", "Log in", "Sign up", "Archive"],
    "footer": ["© 2024 {s}", "Copyright {s} All rights reserved.", "Privacy policy", "Terms of use", "Imprint", "{s}"],
    "notice": ["We use cookies. {s}", "Accept all cookies", "This site uses cookies to {s}", "Please enable JavaScript.", "{s}"],
    "advert": ["Advertisement", "Sponsored", "Buy now! {s}", "{s}", "{l}"],
    "aside": ["Related articles", "Most read", "Popular posts", "Read more: {s}", "{s}", "Tags", "Share this", "{l}"],
    "comments": ["Comments", "3 comments", "{l}", "{s}", "Reply", "{p}", "{p}"],
    "form": ["Subscribe to our newsletter", "Your email", "Search", "Send", "Name", "Submit", "{s}"],
    "header": ["{s}", "Welcome to {s}", "Skip to content", "{s}"],
}
_STOCK_WORDS = sorted({w.lower() for texts in STOCK.values() for text in texts for w in text.split() if w.isalpha()})
#: Names that pages give the containers of each part, as class, id or role.
NAMES = {
    "nav": "nav navbar navigation menu main-menu topnav breadcrumb breadcrumbs pagination pager links toc tabs",
    "footer": "footer site-footer page-footer bottom copyright legal colophon credits foot",
    "notice": "notice cookie cookie-banner consent gdpr alert warning banner popup modal message overlay paywall info",
    "advert": "ad ads advert advertisement adsbox sponsor sponsored promo promotion banner-ad commercial teaser-ad",
    "aside": "sidebar side-bar aside related widget recommended popular share social tags author-box complementary rail more",
    "comments": "comments comment comment-list reader-comments discussion disqus replies responses feedback thread reviews",
    "form": "form search newsletter subscribe signup login contact-form search-box",
    "header": "header site-header masthead top branding logo page-header banner-top head topbar",
    "main": "content article post entry main story body text post-content article-body entry-content main-content page prose",
}
TAGS = {
    "nav": ["nav", "div", "ul", "nav"], "footer": ["footer", "div", "footer"], "notice": ["div", "section", "aside", "p", "dialog"],
    "advert": ["div", "aside", "section", "ins", "p"], "aside": ["aside", "div", "section", "aside"],
    "comments": ["div", "section", "ol", "ul"], "form": ["form", "div", "div", "section"], "header": ["header", "div", "header"],
    "main": ["article", "main", "div", "section", "td", "article"],
}


class _Writer:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.main: list[str] = []

    def sentence(self, low: int, high: int) -> str:
        pick = self.random
        letters = pick.choice(["etaoinshrdlu", "eaosnridlctuñó", "enisratdhuöß", "esaitnrulodéè", "оеаинтсрвлк"])
        words = ["".join(pick.choices(letters, k=pick.randint(1, 9))) for _ in range(pick.randint(low, high))]
        if pick.random() < 0.3:  # words of the stock phrases occur in any text
            words = [pick.choice(_STOCK_WORDS) if pick.random() < 0.3 else word for word in words]
        return " ".join(words).capitalize() + pick.choice([".", ".", ".", "", "!", "?"])

    def phrase(self, part: str) -> str:
        text = self.random.choice(STOCK[part])
        return text.format(s=self.sentence(1, 9), l=self.sentence(8, 30), p=self.sentence(20, 90))

    def opening(self, part: str, plain: float) -> tuple[str, str]:
        """A container's opening tag and its name; some have no telling tag or class."""
        tag, names = self.random.choice(TAGS[part]), ""
        telling = tag not in ("div", "section", "p", "td", "ol", "ul", "ins")
        if self.random.random() > (plain if telling else 0.03):
            names = f' {self.random.choice(["class", "class", "id"])}="{self.random.choice(NAMES[part].split())}"'
        return f"<{tag}{names}>", tag

    def aside(self, part: str) -> str:
        """A part of the page that is not main text."""
        start, tag = self.opening(part, 0.5)
        inner = []
        for _ in range(self.random.choice([1, 1, 2, 3, 6])):
            text, shape = self.phrase(part), self.random.random()
            if part == "nav" or shape < 0.25:
                inner.append(f'<li><a href="#">{text}</a></li>')
            elif part == "form" and shape < 0.7:
                inner.append(self.random.choice(["<label>{}</label><input>", "<button>{}</button>", "<p>{}</p>"]).format(text))
            elif len(inner) == 0 and shape < 0.5:
                inner.append(text)
            else:
                inner.append(self.random.choice(["<p>{}</p>", "<div>{}</div>", "<h2>{}</h2>", "<h3>{}</h3>", "<h4>{}</h4>", "<span>{}</span>"]).format(text))
        return start + "".join(inner) + f"</{tag}>"

    def sentence_of_main(self, low: int, high: int) -> str:
        self.main.append(self.sentence(low, high))
        return self.main[-1]

    def block(self, tag: str, low: int, high: int) -> str:
        text = self.sentence_of_main(low, high)
        words = text.split(" ")
        if len(words) > 3 and self.random.random() < 0.3:
            at = self.random.randrange(len(words))
            words[at] = self.random.choice(['<a href="#">{}</a>', "<b>{}</b>", "<em>{}</em>"]).format(words[at])
        close = "" if tag == "p" and self.random.random() < 0.2 else f"</{tag}>"
        return f"<{tag}>{' '.join(words)}{close}"

    def article(self) -> str:
        pick = self.random
        start, tag = self.opening("main", 0.7)
        title = self.block(pick.choice(["h1", "h1", "h2"]), 1, 12)
        parts = [f"<header>{title}</header>" if pick.random() < 0.15 else title]
        for _ in range(pick.choice([0, 1, 2, 4, 8, 16])):
            kind = pick.random()
            if kind < 0.68:
                parts.append(self.block("p", *pick.choice([(1, 3), (2, 12), (10, 40), (30, 120)])))
            elif kind < 0.76:
                parts.append(self.block(pick.choice(["h2", "h3"]), 1, 8))
            elif kind < 0.82:
                parts.append("<ul>" + "".join(self.block("li", 1, 15) for _ in range(3)) + "</ul>")
            elif kind < 0.84:
                parts.append(f"<hr>{self.sentence_of_main(5, 60)}<hr>")
            elif kind < 0.89:
                parts.append(self.block(pick.choice(["blockquote", "pre", "td", "figcaption", "div"]), 3, 40))
            else:
                parts.append(self.aside(pick.choice(["advert", "aside", "notice", "form", "nav"])))
        if pick.random() < 0.25:
            parts.append(self.aside("comments"))
        return start + "".join(parts) + f"</{tag}>"


def example_page(seed: int) -> tuple[str, list[str]]:
    """The html of one page, and the texts of its main blocks."""
    writer = _Writer(seed)
    pick = writer.random
    before = [writer.aside(p) for p in ("notice", "header", "nav", "form", "advert", "aside") if pick.random() < 0.45]
    after = [writer.aside(p) for p in ("comments", "aside", "advert", "form", "nav", "notice") if pick.random() < 0.3]
    if pick.random() < 0.8:
        after.append(writer.aside("footer"))
    body = "".join(before) + writer.article() + "".join(after)
    if pick.random() < 0.3:
        body = f'<div class="{pick.choice(["wrapper", "container", "page", "row", "site", "layout"])}">{body}</div>'
    return f"<html><head><title>{writer.sentence(2, 8)}</title></head><body>{body}</body></html>", writer.main
