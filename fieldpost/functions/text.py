"""String expressions for grouping keys, null placeholders and HTML."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, replace, when

ColumnOrName = Column | str

PLACEHOLDER = "-"
NO_KEY = "none"
ALL_KEYS = "all"

# The ampersand comes first, so that the other entities are not escaped twice.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def quoted_column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def fill_placeholder(value: ColumnOrName, placeholder: str = PLACEHOLDER) -> Column:
    """Cast a value to string, replacing null with ``placeholder``."""
    return coalesce(as_column(value).cast("string"), lit(placeholder))


def key_to_text(key: ColumnOrName) -> Column:
    """Cast a grouping key to a decimal string. Nulls are preserved so that unrelated rows never form a group."""
    return as_column(key).cast("string")


def key_or_none(key: ColumnOrName) -> Column:
    """Cast a grouping key to a decimal string, replacing null with ``none``."""
    return fill_placeholder(key, NO_KEY)


def escape_html(value: ColumnOrName) -> Column:
    """Escape a value for use in an HTML element or quoted attribute. Null becomes an empty string."""
    return _escape_texts([fill_placeholder(value, "")])[0]


def html_row(cells: Iterable[ColumnOrName], tag: str = "td") -> Column:
    """Render a ``<tr>`` with one escaped cell per value. Most rows have no special characters and skip escaping."""
    texts = [fill_placeholder(cell, "") for cell in cells]
    sep = f"</{tag}><{tag}>"
    has_markup = concat(*texts).rlike(f"[{''.join(_HTML_ENTITIES)}]")
    inner_html = when(has_markup, concat_ws(sep, *_escape_texts(texts))).otherwise(
        concat_ws(sep, *texts)
    )
    return concat(lit(f"<tr><{tag}>"), inner_html, lit(f"</{tag}></tr>"))


def _escape_texts(texts: list[Column]) -> list[Column]:
    for character, entity in _HTML_ENTITIES.items():
        old, new = lit(character), lit(entity)
        texts = [replace(text, old, new) for text in texts]
    return texts
