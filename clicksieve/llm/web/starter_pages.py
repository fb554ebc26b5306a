"""Synthetic labelled pages for bootstrapping the block classifier until real labelled data is available.

The classifier uses only word counts and position, never the words themselves, so the pages are common layouts filled
with placeholder text. Each uses one of three markup styles: semantic tags, descriptive class names, or plain divs.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession

from clicksieve.session import create_small_df

NUM_SYNTHETIC_PAGES = 2_000

# Maps each page section to its semantic tag and typical class name.
_PAGE_SECTIONS = {
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "ad"),
    "main": ("main", "content"),
    "article": ("article", "post"),
    "related": ("aside", "related"),
    "comments": ("section", "comments"),
    "sidebar": ("aside", "sidebar"),
    "footer": ("footer", "footer"),
}
_MARKUP_STYLES = ("semantic", "named", "bare")
_LAYOUT_TEMPLATES = (
    "{}{}",
    "{}{}",
    "<div>{}{}</div>",
    "<table><tr><td>{}</td><td>{}</td></tr></table>",
)
_COMMENT_TEMPLATES = (
    "<div><p>{1}</p></div>",
    "<div>{0}<p>{1}</p></div>",
    "<div><div>{0}</div>{1}</div>",
    "<p>{0} {1}</p>",
)


def generate_synthetic_pages(
    spark: SparkSession, count: int = NUM_SYNTHETIC_PAGES, seed: int = 0
) -> DataFrame:
    """Return a DataFrame of synthetic ``html`` pages and their main ``text``, with one block per line."""
    return create_small_df(
        spark,
        (generate_synthetic_page(seed, i) for i in range(count)),
        "html string, text string",
    )


def generate_synthetic_page(seed: int, page_index: int) -> tuple[str, str]:
    builder = _PageBuilder(
        Random(f"{seed}:{page_index}"), _MARKUP_STYLES[page_index % len(_MARKUP_STYLES)]
    )
    return builder.page(), "\n".join(builder.main_text)


class _PageBuilder:
    def __init__(self, rng: Random, markup_style: str):
        self.main_text: list[str] = []
        self._random, self._dialect = rng, markup_style
        # Boilerplate length multiplier: on some pages, comments and notices are longer than any article paragraph.
        self._wordiness = rng.choice([1, 1, 1, 2, 4])
        self._clutter = rng.choice([0.1, 0.6, 0.6, 0.8])
        self._has_loose_text = self._chance(0.08)

    def page(self) -> str:
        top = self._some(self._header, self._menu, self._notice, self._advert)
        trailer = self._some(self._related, self._comments, self._advert, self._form)
        trailer_inside = self._chance(0.2)
        if self._chance(0.05):
            content = self._related()
        else:
            headline = self._headline()
            headline_outside = self._chance(0.15)
            article = self._part(
                "article",
                headline * (not headline_outside)
                + self._body()
                + trailer * trailer_inside,
            )
            content = (
                headline * headline_outside + article + trailer * (not trailer_inside)
            )
        if self._chance(0.5):
            content = self._part("main", content)
        columns = self._random.sample([content, self._some(self._sidebar)], 2)
        layout = self._random.choice(_LAYOUT_TEMPLATES)
        return f"<html><body>{top}{layout.format(*columns)}{self._some(self._footer, self._notice)}</body></html>"

    def _headline(self) -> str:
        template = self._random.choice(
            ["<h1>{}</h1>"] * 5 + ["<header><h1>{}</h1></header>", "<h2>{}</h2>", ""]
        )
        return template and template.format(self._content(1, 12))

    def _body(self) -> str:
        lead = self._paragraph() if self._chance(0.3) else ""
        sections = [
            self._passages() for _ in range(self._random.choice([1, 1, 1, 2, 3]))
        ]
        wrapper = self._random.choice(
            ["{}"] * 4 + ["<section>{}</section>", "<div>{}</div>"]
        )
        body = "".join(map(wrapper.format, sections))
        return lead + (f"<div>{body}</div>" if self._chance(0.25) else body)

    def _passages(self) -> str:
        if self._has_loose_text:
            return f"{self._content(10, 400)}<hr>"
        builders = [
            self._paragraph,
            self._line,
            self._subheading,
            self._list,
            self._quote,
            self._table,
            self._insert,
        ]
        sampled = self._random.choices(
            builders,
            [12, 4, 2, 1, 1, 0.4, 1.2],
            k=self._random.choice([0, 1, 3, 6, 10]),
        )
        return self._random.choice([self._paragraph] * 5 + [self._line])() + "".join(
            build() for build in sampled
        )

    def _paragraph(self) -> str:
        return f"<p>{self._content(8, self._random.choice([40, 110, 110, 250]))}</p>"

    def _line(self) -> str:
        return f"<p>{self._content(1, 8)}</p>"

    def _subheading(self) -> str:
        return (
            "<h{0}>{1}</h{0}>".format(self._random.randint(2, 4), self._content(1, 8))
            + self._paragraph()
        )

    def _list(self) -> str:
        return (
            "<ul>"
            + "".join(f"<li>{self._content(1, 18)}</li>" for _ in self._times(2, 5))
            + "</ul>"
        )

    def _quote(self) -> str:
        return "<{0}>{1}</{0}>".format(
            self._random.choice(["blockquote", "pre"]), self._content(3, 50)
        )

    def _table(self) -> str:
        rows = (
            f"<tr><td>{self._content(1, 6)}</td><td>{self._content(1, 6)}</td></tr>"
            for _ in self._times(2, 3)
        )
        return f"<table>{''.join(rows)}</table>"

    def _insert(self) -> str:
        return self._random.choice(
            [self._advert, self._advert, self._related, self._form, self._notice]
        )()

    def _header(self) -> str:
        title = self._random.choice([self._link, self._filler])(1, 3)
        title_html = self._random.choice(["<div>{}</div>", "<h1>{}</h1>"]).format(title)
        return self._part(
            "header", title_html + self._some(lambda: self._remark(3, 10), self._menu)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(1, 2))

    def _notice(self) -> str:
        action = self._random.choice(
            ["", self._link(1, 3), f"<button>{self._filler(1, 2)}</button>"]
        )
        return self._part("notice", f"{self._remark(6, 45)} {action}")

    def _advert(self) -> str:
        return self._part(
            "advert",
            self._random.choice([self._remark, self._remark, self._link])(2, 25),
        )

    def _related(self) -> str:
        return self._part("related", self._some(self._caption) + self._links(2, 10))

    def _comments(self) -> str:
        template = self._random.choice(_COMMENT_TEMPLATES)

        def build_comment() -> str:
            author = self._random.choice([self._filler, self._link])(1, 4)
            return template.format(author, self._filler(3, 60 * self._wordiness))

        return self._part(
            "comments",
            self._some(self._caption)
            + "".join(build_comment() for _ in self._times(1, 5)),
        )

    def _form(self) -> str:
        return f"<form>{self._remark(2, 20)}<input name=q><button>{self._filler(1, 2)}</button></form>"

    def _sidebar(self) -> str:
        about = self._some(
            self._caption, lambda: f"<p>{self._filler(8, 50 * self._wordiness)}</p>"
        )
        return self._part(
            "sidebar",
            about + self._some(lambda: self._links(1, 8), self._advert, self._form),
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._remark(3, 35) + self._some(lambda: self._links(1, 3))
        )

    def _caption(self) -> str:
        return "<h{0}>{1}</h{0}>".format(
            self._random.randint(2, 4), self._filler(1, 3 * self._wordiness)
        )

    def _remark(self, min_words: int, max_words: int) -> str:
        return self._random.choice(["{}", "<p>{}</p>"]).format(
            self._filler(min_words, max_words * self._wordiness)
        )

    def _links(self, min_words: int, max_words: int) -> str:
        links = [self._link(min_words, max_words) for _ in self._times(2, 6)]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else f"<div>{' | '.join(links)}</div>"
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._filler(min_words, max_words)}</a>'

    def _filler(self, min_words: int, max_words: int) -> str:
        return " ".join("other" for _ in self._times(min_words, max_words))

    def _content(self, min_words: int, max_words: int) -> str:
        words = ["main" for _ in self._times(min_words, max_words)]
        self.main_text.append(" ".join(words))
        num_linked = (
            self._random.randint(0, min(len(words) * 2 // 3, 20))
            if self._chance(0.3)
            else 0
        )
        return f'<a href="/">{" ".join(words[:num_linked])}</a> {" ".join(words[num_linked:])}'

    def _part(self, section: str, content: str) -> str:
        tag, class_name = _PAGE_SECTIONS[section]
        markup_style = (
            self._dialect if self._chance(0.85) else self._random.choice(_MARKUP_STYLES)
        )
        if markup_style == "bare":
            return f"<div>{content}</div>"
        if markup_style == "named" or tag == "section":
            return f'<div class="{class_name}">{content}</div>'
        return f"<{tag}>{content}</{tag}>"

    def _some(self, *builders) -> str:
        return "".join(build() for build in builders if self._chance(self._clutter))

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
