"""Web pages with known main text, from which the extraction model learns.

Pages are put together at random from the parts that sites are made of, with
the names that authors give them.  Words are random letters, as only their
number, length and markup matter.  Every piece of main text starts with
:data:`MARK`, a character that no page uses otherwise.
"""

from __future__ import annotations

from random import Random

MARK = "\ue000"

# Names that pages give to the element around the main text.
MAIN = ("article", "content", "post", "entry", "story", "main", "text", "body", "page", "single", "detail", "prose")
# Names of elements that only arrange others.
FRAME = ("container", "wrapper", "row", "col", "grid", "site", "page", "inner", "layout", "section", "block", "box")
# Parts around the main text: tag names, then class and id names.
PARTS = {
    "menu": (("nav", "div", "ul"), ("nav", "menu", "navbar", "navigation", "breadcrumb", "tabs", "toc", "pagination")),
    "header": (("header", "div"), ("header", "masthead", "topbar", "branding", "logo", "banner", "tagline")),
    "footer": (("footer", "div"), ("footer", "bottom", "copyright", "legal", "imprint", "colophon", "credits")),
    "sidebar": (("aside", "div"), ("sidebar", "aside", "widget", "rail", "related", "recommended", "popular", "tags")),
    "notice": (("div", "section", "dialog"), ("notice", "cookie", "consent", "gdpr", "popup", "modal", "alert",
                                             "paywall", "overlay", "disclaimer")),
    "advert": (("div", "aside", "ins", "span"), ("ad", "ads", "advert", "advertisement", "sponsor", "sponsored",
                                               "promo", "promotion", "adslot", "outbrain")),
    "form": (("form", "div"), ("form", "search", "newsletter", "subscribe", "signup", "login", "contact", "poll")),
    "share": (("div", "ul"), ("share", "social", "sharing", "follow", "toolbar", "buttons", "print", "meta")),
    "comments": (("section", "div", "ol"), ("comments", "comment", "replies", "discussion", "disqus", "respond",
                                            "reviews", "feedback")),
}


class _Page:
    def __init__(self, seed: int):
        self.rnd = Random(seed)
        self.symbols = self.rnd.random() < 0.1

    def words(self, least: int, most: int, stops: float = 0.1) -> str:
        rnd = self.rnd
        count = int(least * (most / least) ** rnd.random())
        words = ["".join(rnd.choices("abcdefghilmnoprstuv", k=rnd.randint(1, 10))) for _ in range(count)]
        words = [w + (rnd.choice((".", ",", ".", "?", ";")) if rnd.random() < stops else "") for w in words]
        return " ".join(w + rnd.choice(("%%%", "***", "&amp;&amp;")) for w in words) if self.symbols else " ".join(words)

    def element(self, tag: str, names: tuple, inside: str, named: float = 0.8) -> str:
        """``inside`` in an element that often carries one or two of ``names``."""
        rnd = self.rnd
        if rnd.random() > named:
            return f"<{tag}>{inside}</{tag}>"
        value = rnd.choice(names)
        if rnd.random() < 0.3:
            value += rnd.choice(("-", " ", "_")) + rnd.choice((*names, *FRAME, *MAIN))
        return f'<{tag} {rnd.choice(("class", "class", "id"))}="{value}">{inside}</{tag}>'

    def links(self, least: int, most: int) -> str:
        count = self.rnd.randint(least, most)
        links = [f'<a href="/{i}">{self.words(1, 8, 0.02)}</a>' for i in range(count)]
        if self.rnd.random() < 0.6:
            return f"<ul>{''.join(f'<li>{a}</li>' for a in links)}</ul>"
        return self.rnd.choice((" | ", " ", "<br>")).join(links)

    def part(self, kind: str) -> str:
        rnd = self.rnd
        tags, names = PARTS[kind]
        tag = rnd.choice(tags)
        if kind in ("menu", "share"):
            inside = self.links(2, 12)
        elif kind == "comments":
            said = [self.element("div", ("comment", "reply", "text", "body", "content"),
                                 f"<b>{self.words(1, 2, 0)}</b><p>{self.words(2, 80)}</p>", 0.7)
                    for _ in range(rnd.randint(1, 12))]
            inside = f"<h3>{self.words(1, 3, 0)}</h3>{''.join(said)}"
        elif kind == "form":
            inside = f"{self.words(1, 20)}<input name=q><button>{self.words(1, 2)}</button>"
        elif kind == "header" and rnd.random() < 0.6:
            inside = f"<h1>{self.words(1, 5, 0)}</h1>{self.part('menu') if rnd.random() < 0.5 else ''}"
        elif kind in ("sidebar", "footer") and rnd.random() < 0.6:
            inside = f"<h3>{self.words(1, 4, 0)}</h3>{self.links(1, 10)}<p>{self.words(1, 30)}</p>"
        else:
            text = self.words(1, 50)
            inside = rnd.choice((text, f"<p>{text}</p>", f"&copy; {text}", f'{text} <a href="#">{self.words(1, 4)}</a>'))
        # Parts without a telling tag need a telling name.
        return self.element(tag, names, inside, 0.5 if tag in ("nav", "header", "footer", "aside", "form") else 1)

    def main(self) -> str:
        rnd = self.rnd
        pieces = [f"<{h}>{MARK}{self.words(1, 14, 0.05)}</{h}>" for h in rnd.choice((("h1",), ("h1",), ("h2",), ()))]
        style = rnd.random()
        for _ in range(int(40 ** rnd.random()) if pieces and rnd.random() < 0.97 else 1):
            text = MARK + self.words(1, 150)
            kind = rnd.random()
            if kind < 0.04:
                items = "".join(f"<li>{MARK}{self.words(1, 20)}</li>" for _ in range(rnd.randint(2, 8)))
                pieces.append(f"<ul>{items}</ul>")
            elif kind < 0.07:
                pieces.append(f"<h3>{MARK}{self.words(1, 8, 0)}</h3>")
            elif kind < 0.09:
                cells = "".join(f"<tr><td>{MARK}{self.words(1, 5)}</td><td>{MARK}{self.words(1, 5)}</td></tr>"
                                for _ in range(rnd.randint(2, 8)))
                pieces.append(f"<table>{cells}</table>")
            elif kind < 0.12:
                pieces.append(f"<blockquote><p>{text}</p></blockquote>")
            elif style < 0.75:
                link = f' <a href="/x">{self.words(1, 4)}</a> ' if rnd.random() < 0.2 else ""
                pieces.append(rnd.choice((f"<p>{text}{link}</p>", f"<p>{text}{link}</p>", f"<p><b>{text}<br>")))
            else:
                pieces.append(f"<div>{text}</div>" if style < 0.9 else f"{text}<br><br>")
        if rnd.random() < 0.35:
            for kind in rnd.choices(("advert", "share", "form", "sidebar", "comments", "notice", "menu"),
                                    k=rnd.randint(1, 3)):
                pieces.insert(len(pieces) if kind == "comments" else rnd.randint(0, len(pieces)), self.part(kind))
        tag = rnd.choice(("article", "article", "main", "section", "div", "div", "div", "td"))
        return self.element(tag, MAIN, "".join(pieces), 0.3 if tag in ("article", "main") else 0.8)

    def html(self) -> str:
        rnd = self.rnd
        before = [self.part(k) for k in ("notice", "header", "menu", "form", "advert", "share", "sidebar")
                  if rnd.random() < 0.35]
        after = [self.part(k) for k in ("share", "advert", "sidebar", "comments", "notice", "form", "menu")
                 if rnd.random() < 0.25]
        middle = self.main() if rnd.random() < 0.97 else ""
        if rnd.random() < 0.3:
            middle = self.element("div", FRAME, middle + "".join(after[:1]))
            after = after[1:]
        inside = "".join([*before, middle, *after, self.part("footer") if rnd.random() < 0.8 else ""])
        for _ in range(rnd.choice((0, 0, 1, 2))):
            inside = self.element("div", FRAME, inside)
        return f"<html><head><title>{self.words(1, 9)}</title></head><body>{inside}</body></html>"


def example_pages(count: int) -> list[str]:
    """``count`` pages, the same ones every time."""
    return [_Page(seed).html() for seed in range(count)]
