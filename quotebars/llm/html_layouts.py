"""Synthetic labelled pages for training the extractor, built from common page components and filler words.

A crawl may contain few layouts with markup clear enough to learn from. These pages cover the rest, each in one of three
markup styles: semantic elements, descriptive class names, or anonymous `div` elements.
"""

import random

from quotebars.llm.html_blocks import CLOSING_HEADINGS, NOTICE_KEYWORDS, ZONE_KEYWORDS

_SEMANTIC_TAGS = dict(
    content="article",
    menu="nav",
    head="header",
    foot="footer",
    side="aside",
    form="form",
)
_MARKUP_STYLES = ("semantic", "named", "semantic", "named", "anonymous")


def generate_synthetic_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate `count` (html, main_text) pairs."""
    return [
        _SyntheticSite(
            random.Random(f"{seed} {n}"), _MARKUP_STYLES[n % len(_MARKUP_STYLES)]
        ).page()
        for n in range(count)
    ]


class _SyntheticSite:
    def __init__(self, rng: random.Random, markup_style: str) -> None:
        self._chance, self._manner = rng, markup_style
        self._paragraph_tag = rng.choice(("p", "p", "p", "div"))
        self._main: list[str] = []

    def page(self) -> tuple[str, str]:
        title = self._chance.choice(
            ("<h1>{}</h1>", "<h1><a href=/>{}</a></h1>", "<div>{}</div>")
        )
        header = self._zone(
            "head",
            title.format(self._words(1, 4))
            + self._some(self._links("menu"), self._note()),
        )
        top = self._some(
            header, self._links("menu"), self._box("notice"), self._box("advert")
        )
        teaser = f"<article><h3><a href=#>{self._words(2, 8)}</a></h3>{self._note()}</article>"
        teaser = teaser if self._manner == "semantic" else self._note()
        sidebar = self._zone(
            "side", self._heading() + self._some(self._links("side"), teaser)
        )
        form = self._zone(
            "form",
            f"<label>{self._words(1, 8)}</label><input name=q>"
            + self._some(self._note()),
        )
        middle = (
            self._some(sidebar, share=0.2)
            + self._article()
            + self._some(self._comments(), sidebar, form)
        )
        if self._manner != "anonymous" and self._chance.random() < 0.5:
            middle = (
                f"<main>{middle}</main>"
                if self._manner == "semantic"
                else f"<div id=main>{middle}</div>"
            )
        footer = self._zone(
            "foot",
            self._some(self._links("menu"), self._note(), "&copy; ")
            + self._words(2, 25),
        )
        body = (
            top + middle + self._some(self._box("advert"), footer, self._box("notice"))
        )
        if self._manner == "semantic" and self._chance.random() < 0.15:
            body = self._chance.choice(
                ("<form>{}</form>", "<div class=sidebar-layout>{}</div>")
            ).format(body)
        return f"<html><body>{body}</body></html>", "\n".join(self._main)

    def _article(self) -> str:
        has_zone_markup = self._manner != "anonymous"
        if has_zone_markup and self._chance.random() < 0.05:
            return ""
        title = self._kept("h1", 1, 14, "") if self._chance.random() < 0.9 else ""
        if self._manner == "semantic" and self._chance.random() < 0.3:
            title = f"<header>{title}{self._some(self._box('about'))}</header>"
        passages = [
            self._passage()
            for _ in range(
                self._chance.randint(1 if has_zone_markup or title else 4, 9)
            )
        ]
        wrapper = (
            "<div class=story-body>{}</div>" if has_zone_markup else "<div>{}</div>"
        )
        if chunk_size := self._chance.choice((0, 0, 0, 1, 3, 9)):
            passages = [
                wrapper.format("".join(passages[i:][:chunk_size]))
                for i in range(0, len(passages), chunk_size)
            ]
        ending = self._some(
            self._box("foot"), self._comments(), share=0.2 if has_zone_markup else 0
        )
        article = (
            title
            + "".join(passages)
            + self._some(self._link_list(), share=0.2)
            + ending
        )
        return (
            article
            if self._chance.random() < 0.08 and has_zone_markup
            else self._zone("content", article)
        )

    def _passage(self) -> str:
        match self._chance.randrange(14):
            case 0:
                return self._kept(
                    self._chance.choice(("h2", "h3", "h4")), 1, 8, ""
                ) + self._kept("p", 20, 120)
            case 1:
                return (
                    f"<ul>{''.join(self._kept('li', 1, 20, '') for _ in range(3))}</ul>"
                )
            case 2:
                return self._kept(
                    self._chance.choice(("blockquote", "pre", "div", "figcaption")),
                    3,
                    90,
                )
            case 3:
                return f"<table><tr>{self._kept('th', 1, 3, '')}{self._kept('td', 1, 6, '')}</tr></table>"
            case 4:
                return f"<section>{self._kept('h2', 1, 8, '')}{self._kept('p', 5, 120)}</section>"
            case 5:
                return self._kept(self._paragraph_tag, 1, 6)
            case 6 | 7 if self._manner != "anonymous":
                boilerplate_zone = self._chance.choice(
                    ("advert", "side", "form", "notice", "about", "menu")
                )
                return self._kept("p", 10, 120) + self._chance.choice(
                    (self._box, self._links)
                )(boilerplate_zone)
            case 8:
                return f"<div>{self._kept('p', 5, 120)}</div>"
            case _:
                return self._kept(self._paragraph_tag, 10, 160)

    def _comments(self) -> str:
        templates = {
            "semantic": (
                "<article><footer>{}</footer>{}</article>",
                "<div class=comment><b>{}</b>{}</div>",
            ),
            "named": (
                "<div class=comment><b>{}</b><div class=text>{}</div></div>",
                "<h4>{}</h4>{}",
            ),
            "anonymous": ("<div><a href=#>{}</a>{}</div>", "<div><b>{}</b>{}</div>"),
        }
        template = self._chance.choice(templates[self._manner])
        max_words = 40 if self._manner == "anonymous" else 150
        posts = [
            template.format(self._words(1, 2), self._note(max_words))
            for _ in range(self._chance.randint(1, 5))
        ]
        return self._zone("comments", self._heading() + "".join(posts))

    def _kept(self, tag: str, min_words: int, max_words: int, suffix: str = ".") -> str:
        noise_keyword = self._some(
            f" {self._chance.choice(NOTICE_KEYWORDS)}", share=0.03
        )
        text = (
            self._words(min_words, max_words)
            + noise_keyword
            + self._some(suffix, share=0.9)
        )
        self._main.append(text)
        if text.count(" ") > 3 and self._chance.random() < 0.2:
            text = "<a href=#>" + text.replace(" ", "</a> ", 1)
        return f"<{tag}>{text}</{tag}>"

    def _zone(self, zone: str, inner_html: str) -> str:
        if self._manner == "anonymous":
            return f"<div>{inner_html}</div>"
        prefix = self._some(
            f"{self._chance.choice(ZONE_KEYWORDS['content'].split())}-", share=0.3
        )
        class_attr = (
            f" class={prefix}{self._chance.choice(ZONE_KEYWORDS[zone].split())}"
        )
        if self._manner == "semantic" and zone in _SEMANTIC_TAGS:
            return f"<{_SEMANTIC_TAGS[zone]}{self._some(class_attr, share=0.2)}>{inner_html}</{_SEMANTIC_TAGS[zone]}>"
        return f"<div{class_attr}>{inner_html}</div>"

    def _links(self, zone: str) -> str:
        return self._zone(zone, self._link_list())

    def _link_list(self) -> str:
        items = [
            f"<li><a href=#>{self._words(1, 4)}</a></li>"
            for _ in range(self._chance.randint(2, 5))
        ]
        return f"<ul>{''.join(items)}</ul>"

    def _box(self, zone: str) -> str:
        keyword = self._some(f"{self._chance.choice(NOTICE_KEYWORDS)} ")
        return self._zone(
            zone,
            self._chance.choice(
                (self._note(), keyword + self._words(1, 25) + self._some("."))
            ),
        )

    def _heading(self) -> str:
        level = self._chance.randint(2, 4)
        candidates = (self._words(1, 3), self._chance.choice(CLOSING_HEADINGS))
        return f"<h{level}>{self._chance.choice(candidates)}</h{level}>"

    def _note(self, max_words: int = 40) -> str:
        return f"<p>{self._words(3, max_words)}.</p>"

    def _words(self, min_words: int, max_words: int) -> str:
        word_ids = self._chance.choices(
            range(100_000), k=self._chance.randint(min_words, max_words)
        )
        return " ".join(f"w{word_id}" for word_id in word_ids)

    def _some(self, *parts: str, share: float = 0.6) -> str:
        return "".join(part for part in parts if self._chance.random() < share)
