"""Generate synthetic labelled pages from common web layouts, using placeholder text.

Crawled pages can only be labelled when their markup already identifies the article. Synthetic pages also provide
training data for sites that identify it only by class name, or not at all.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps each page section to its semantic HTML tags and common class names.
_PAGE_SECTIONS = {
    "article": (
        ("article",),
        ("post", "entry", "story", "article", "content", "main-content"),
    ),
    "body": (("div", "section"), ("entry-content", "article-body", "text", "inner")),
    "title": (("header",), ("entry-header", "post-head", "title")),
    "main": (("main",), ("main", "content", "primary", "column")),
    "wrapper": (
        ("div",),
        ("page", "wrapper", "container", "row", "layout", "has-sidebar"),
    ),
    "header": (("header",), ("header", "site-header", "masthead", "top")),
    "menu": (("nav",), ("menu", "nav", "main-nav", "breadcrumbs")),
    "sidebar": (("aside",), ("sidebar", "widget-area", "rail")),
    "related": (
        ("aside", "nav", "footer"),
        ("related", "share", "tags", "related-post"),
    ),
    "teasers": (
        ("section", "div"),
        ("related", "more-stories", "teaser-list", "recommended"),
    ),
    "advert": (("aside", "div"), ("ad", "advert", "sponsored", "promo", "article-ad")),
    "notice": (("div",), ("cookie-notice", "consent", "alert", "banner")),
    "form": (("form",), ("newsletter", "search", "login")),
    "comments": (
        ("section", "div"),
        ("comments", "discussion", "replies", "post-comments"),
    ),
    "comment": (
        ("article", "article", "div", "li"),
        ("comment", "reply", "item", "post"),
    ),
    "footer": (("footer",), ("footer", "site-footer", "legal")),
}
_SEMANTIC, _NAMED, _BOTH, _OPAQUE = range(4)


def labelled_layouts(
    spark: SparkSession, num_pages: int = 600, seed: int = 0
) -> DataFrame:
    """Generate ``num_pages`` pages with random layouts, returning their ``html`` and expected main ``text``."""
    html, text = zip(
        *(
            _PageGenerator(random.Random(f"{seed}/{page_index}")).labelled()
            for page_index in range(num_pages)
        )
    )
    return spark.createDataFrame(pa.table({"html": html, "text": text}))


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._draw, self._lines = rng, []
        self._style = rng.choice((_SEMANTIC, _NAMED, _BOTH, _OPAQUE))
        self._has_classes = self._chance(0.6)

    def labelled(self) -> tuple[str, str]:
        top = self._some(
            {self._notice: 0.4, self._header: 0.7, self._menu: 0.6, self._advert: 0.4}
        )
        main_column = (
            self._some({self._menu: 0.2, self._advert: 0.15}) + self._article()
        )
        main_column += self._some(
            {self._related: 0.3, self._teasers: 0.2, self._advert: 0.2}
        )
        main_column += self._some({self._comments: 0.5, self._form: 0.2})
        columns = [
            self._maybe_in("main", main_column, 0.5),
            self._some({self._sidebar: 0.6}),
            self._some({self._menu: 0.1}),
        ]
        self._draw.shuffle(columns)
        use_table_layout = self._style in (_NAMED, _OPAQUE) and self._chance(0.2)
        middle = self._maybe_in(
            "wrapper",
            self._table(columns) if use_table_layout else "".join(columns),
            0.4,
        )
        bottom = self._some({self._form: 0.15, self._footer: 0.9, self._notice: 0.2})
        return self._maybe_in("wrapper", top + middle + bottom, 0.3), "\n".join(
            self._lines
        )

    def _article(self) -> str:
        heading_tag = self._draw.choice(("h1", "h1", "h1", "h1", "h2", "h2", None))
        title = (
            self._maybe_in("title", self._line(heading_tag, 1, 10), 0.2)
            if heading_tag
            else ""
        )
        paragraph_tag = "div" if self._chance(0.2) else "p"
        sections = [
            self._section(paragraph_tag)
            for _ in range(self._draw.choice((1, 1, 1, 2, 3)))
        ]
        if self._chance(0.35):
            tag = self._draw.choice(("section", "div"))
            depth = self._draw.choice((1, 1, 1, 2, 8))
            sections = [
                f"<{tag}>" * depth + section + f"</{tag}>" * depth
                for section in sections
            ]
        trailing_html = self._some({self._related: 0.2, self._form: 0.05})
        if self._style != _OPAQUE:
            trailing_html += self._some(
                {
                    self._comments: 0.15,
                    self._footer: 0.1,
                    self._notice: 0.05,
                    self._sidebar: 0.05,
                }
            )
        return self._maybe_in(
            "article",
            title + self._maybe_in("body", "".join(sections), 0.35) + trailing_html,
            0.85,
        )

    def _table(self, columns: list[str]) -> str:
        """Render the columns in a table-based layout, as used by older sites."""
        cells = "".join(
            f"<td>{column or self._some({lambda: self._links(2): 0.6})}</td>"
            for column in columns
        )
        header_row, footer_row = (
            f"<tr><td>{self._words(1, 12)}</td></tr>" * self._chance(0.4)
            for _ in range(2)
        )
        return f"<table>{header_row}<tr>{cells}</tr>{footer_row}</table>"

    def _section(self, paragraph_tag: str) -> str:
        max_words = (
            self._draw.choice((3, 40, 90, 200)) if self._style != _OPAQUE else 120
        )
        blocks = [self._line(paragraph_tag, max_words // 3, max_words)]
        for _ in range(self._draw.choice((0, 1, 2, 3, 5))):
            blocks.append(
                self._line(
                    paragraph_tag,
                    1,
                    self._draw.choice((5, max_words, max_words)),
                    linked=0.2,
                )
            )
            blocks.append(self._some({self._inset: 0.3, self._related: 0.03}))
            blocks.append(self._some({self._advert: 0.08 * (self._style != _OPAQUE)}))
        return "".join(blocks)

    def _inset(self) -> str:
        """Generate article content other than a plain paragraph, such as a subheading, list or table."""
        outer_tag, inner_tag = self._draw.choice(
            [
                ("", "h2"),
                ("", "h3"),
                ("", "pre"),
                ("", "blockquote"),
                ("blockquote", "p"),
                ("ul", "li"),
                ("ol", "li"),
            ]
            + [
                ("dl", "dd"),
                ("table><tr", "td"),
                ("table><tr", "th"),
                ("figure", "figcaption"),
            ]
        )
        if not outer_tag:
            return self._line(inner_tag, 1, 15)
        items = "".join(
            self._line(inner_tag, 1, 15, linked=0.1)
            for _ in range(self._draw.randint(1, 4))
        )
        return f"<{outer_tag}>{items}</{outer_tag.partition('>')[0]}>"

    def _header(self) -> str:
        name_template = self._draw.choice(
            (
                "<h1>{}</h1>",
                "<h1><a>{}</a></h1>",
                "<div>{}</div>",
                "<a>{}</a>",
                "<a>{}</a>",
            )
        )
        tagline = f"<p>{self._words(3, 15)}</p>" * self._chance(0.3)
        return self._part(
            "header",
            name_template.format(self._words(1, 3))
            + tagline
            + self._some({self._menu: 0.5}),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _related(self) -> str:
        return self._part("related", self._heading() + self._links(9))

    def _teasers(self) -> str:
        template = self._part("comment", "<h3><a>{}</a></h3><p>{}</p>")
        teasers = (
            template.format(self._words(3, 9), self._words(8, 40))
            for _ in range(self._draw.randint(2, 4))
        )
        return self._part("teasers", "".join(teasers))

    def _sidebar(self) -> str:
        widgets = self._some(
            {
                self._prose: 0.5,
                self._advert: 0.3,
                self._form: 0.2,
                lambda: self._links(8): 0.8,
            }
        )
        return self._part("sidebar", self._heading() + widgets)

    def _advert(self) -> str:
        return self._part(
            "advert", self._prose() + f"<a>{self._words(1, 4)}</a>" * self._chance(0.4)
        )

    def _notice(self) -> str:
        return self._part(
            "notice", self._prose() + "<button>OK</button>" * self._chance(0.5)
        )

    def _form(self) -> str:
        fields = f"{self._some({self._prose: 0.6})}<label>{self._words(1, 4)}</label><input><button>OK</button>"
        return (
            f"<form>{fields}</form>"
            if self._chance(0.6)
            else self._part("form", fields)
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._prose() + self._some({lambda: self._links(2): 0.5})
        )

    def _comments(self) -> str:
        author_template = self._draw.choice(
            ("<div><a>{}</a></div>", "<b>{}</b>", "<h4>{}</h4>", "<p><a>{}</a></p>", "")
        )
        comment_template = self._part("comment", "{}")
        max_words = self._draw.choice((20, 60, 150))
        bodies = [
            f"<p>{self._words(3, max_words)}</p>"
            for _ in range(self._draw.choice((1, 2, 3, 4, 12)))
        ]
        comments = "".join(
            comment_template.format(author_template.format(self._words(1, 3)) + body)
            for body in bodies
        )
        return self._part(
            "comments", self._heading() + comments + self._some({self._form: 0.3})
        )

    def _part(self, section: str, inner_html: str) -> str:
        tags, class_names = _PAGE_SECTIONS[section]
        semantic_probability = (
            0.85 if self._style in (_SEMANTIC, _BOTH) else 0.4 * (section == "article")
        )
        tag = self._draw.choice(tags) if self._chance(semantic_probability) else "div"
        has_semantic_markup = self._style == _SEMANTIC and (
            tag not in ("div", "section") or inner_html.count("<article>") > 1
        )
        if has_semantic_markup or (self._style == _OPAQUE and not self._has_classes):
            return f"<{tag}>{inner_html}</{tag}>"
        class_name = (
            f"c{self._draw.randrange(999)}"
            if self._style == _OPAQUE
            else self._draw.choice(class_names)
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _line(self, tag: str, min_words: int, max_words: int, linked: float = 0) -> str:
        """Generate a main content block and append its text to the page's label."""
        plain_text = self._words(min_words, max_words)
        link_text = f" {self._words(1, 6)}" * self._chance(linked)
        self._lines.append(plain_text + link_text)
        if self._chance(0.2 if tag in ("h1", "h2", "h3") else 0.01):
            plain_text, link_text = "", plain_text + link_text
        return f"<{tag}>{plain_text}<a>{link_text}</a></{tag}>"

    def _links(self, max_words: int) -> str:
        links = [
            f"<a>{self._words(1, max_words)}</a>"
            for _ in range(self._draw.randint(2, 4))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _prose(self) -> str:
        return self._draw.choice(("{}", "<p>{}</p>")).format(
            self._words(3, self._draw.choice((15, 30, 70)))
        )

    def _heading(self) -> str:
        return self._draw.choice(("", "<h2>{}</h2>", "<h3>{}</h3>")).format(
            self._words(1, 3)
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"{self._draw.getrandbits(20):05x}"
            for _ in range(self._draw.randint(min_words, max_words))
        )

    def _maybe_in(self, section: str, inner_html: str, probability: float) -> str:
        return (
            self._part(section, inner_html) if self._chance(probability) else inner_html
        )

    def _some(self, probabilities: dict) -> str:
        return "".join(
            generate()
            for generate, probability in probabilities.items()
            if self._chance(probability)
        )

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability
