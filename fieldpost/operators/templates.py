"""Compilation of HTML templates, edited by business users, into column expressions.

    {{ expression }}                                 an HTML-escaped value
    {% if test %} .. {% elif test %} .. {% else %} .. {% endif %}
    {% for row in rows %} .. {% endfor %}            once per row of the recipient, in order
    {% for row in rows if test %} .. {% endfor %}    only for rows that match the condition
    {% include name %}                               a predefined HTML snippet

Expressions are Spark SQL, restricted to the keywords and functions below. Inside a loop, ``row.<column>``
is the current row's value. Outside, ``first.<column>`` is the value from the recipient's first row, and
``row.<column>`` may appear in an aggregate such as ``sum(row.quantity)``. Values keep their types until they are
rendered, so dates compare as dates. A null renders as an empty string and fails every comparison.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence, Set

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit, struct, when

from fieldpost.functions.dates import format_date
from fieldpost.functions.text import escape_html
from fieldpost.operators.filters import filter_present
from fieldpost.operators.groups import concat_group_texts

KEYWORDS = frozenset("and between distinct false in is like not null or true".split())
FUNCTIONS = frozenset(
    "abs avg coalesce concat count count_if format_number if initcap length lower max min sum trim upper".split()
)

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_LOOP = re.compile(r"row\s+in\s+rows(?:\s+if\s+(.+))?", re.DOTALL)
_TOKEN = re.compile(
    r"""(?P<text>'[^']*'|"[^"]*")|(?P<name>[A-Za-z_][\w.]*)|--|/\*|[^\d\s.,()=!<>+*/%-]"""
)
_UNCLOSED = re.compile(r"\{[{%].{0,20}", re.DOTALL)


class TemplateError(ValueError):
    """Raised for an invalid template. The message identifies the offending tag or token."""


def render_template(
    df: DataFrame,
    key: str,
    order_by: str,
    template: str,
    max_rows: int | None = None,
    snippets: Mapping[str, str] | None = None,
    values: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Render the template for each non-null key, returning ``html`` and ``n_rows``.

    ``values`` are variables available anywhere in the template; each must be constant within a group. A group with
    more than ``max_rows`` rows is split into parts (``part_no`` of ``n_parts``). Loops cover only their part's rows,
    while aggregates always cover the whole group. An invalid template raises before any Spark job runs.
    """
    rows = filter_present(df, key).withColumns(values or {})
    compiled = _CompiledTemplate(
        template, rows, set(df.columns), order_by, snippets or {}, set(values or ())
    )
    totals = struct(*compiled.totals or [lit("")]).alias("_totals")
    grouped = concat_group_texts(
        rows, [key], compiled.loops, [order_by], max_rows, also=[totals]
    )
    return grouped.withColumn("html", compiled.html).drop("_totals", *compiled.loops)


def _format_html_value(value: Column, dtype: str) -> Column:
    """Format a value for HTML output. Dates and integers cannot contain markup, so they skip escaping."""
    if dtype == "date":
        return format_date(value)
    return value.cast("string") if dtype in ("int", "bigint") else escape_html(value)


class _CompiledTemplate:
    """A template compiled to aggregates (``totals``), per-row strings (``loops``) and the ``html`` combining them."""

    def __init__(
        self,
        template: str,
        rows: DataFrame,
        fields: Set[str],
        order_by: str,
        snippets: Mapping[str, str],
        values: Set[str],
    ):
        self._pieces = iter(_TAG.split(template))
        self._rows = rows
        self._fields = fields
        self._order_by = order_by
        self._snippets, self._values = snippets, values
        self.totals: list[Column] = []
        self.loops: dict[str, Column] = {}
        self.html, _, _ = self._block(in_loop=False)

    def _block(
        self, in_loop: bool, until: Sequence[str] = ()
    ) -> tuple[Column, str, str]:
        """Compile up to one of the ``until`` tags, returning the block with that tag's keyword and argument."""
        fragments = []
        for token in self._pieces:
            if not _TAG.fullmatch(token):
                if unclosed := _UNCLOSED.search(token):
                    raise TemplateError(
                        f"the tag that begins {unclosed.group()!r} is not closed"
                    )
                fragments.append(lit(token))
            elif token.startswith("{{"):
                fragments.append(_format_html_value(*self._value(token[2:-2], in_loop)))
            else:
                keyword, argument = re.fullmatch(
                    r"\s*(\S*)\s*(.*?)\s*", token[2:-2], re.DOTALL
                ).groups()
                if keyword in until:
                    return concat_ws("", *fragments), keyword, argument
                fragments.append(self._statement(keyword, argument, in_loop))
        if until:
            raise TemplateError(f"{{% {until[-1]} %}} is missing")
        return concat_ws("", *fragments), "", ""

    def _statement(self, keyword: str, argument: str, in_loop: bool) -> Column:
        if keyword == "if":
            return self._choice(argument, in_loop)
        if (
            keyword == "for"
            and not in_loop
            and (loop_match := _LOOP.fullmatch(argument))
        ):
            return self._loop(loop_match.group(1) or "true")
        if keyword == "include" and argument in self._snippets:
            return lit(self._snippets[argument])
        raise TemplateError(f"{{% {keyword} {argument} %}} cannot be used here")

    def _choice(self, predicate: str, in_loop: bool) -> Column:
        condition = self._test(predicate, in_loop)
        body, end_tag, argument = self._block(in_loop, until=("elif", "else", "endif"))
        branch = when(condition, body)
        if end_tag == "elif":
            return branch.otherwise(self._choice(argument, in_loop))
        return (
            branch.otherwise(self._block(in_loop, until=("endif",))[0])
            if end_tag == "else"
            else branch
        )

    def _loop(self, predicate: str) -> Column:
        name = f"_loop_{len(self.loops)}"
        condition = self._test(predicate, in_loop=True)
        self.loops[name] = when(
            condition, self._block(in_loop=True, until=("endfor",))[0]
        )
        return col(name)

    def _test(self, expression: str, in_loop: bool) -> Column:
        value, dtype = self._value(expression, in_loop)
        if dtype != "boolean":
            raise TemplateError(f"{expression!r} is not a test")
        return value

    def _value(self, expression: str, in_loop: bool) -> tuple[Column, str]:
        """Compile an expression and return it with its data type.

        Spark's analyzer validates that it is a row-level expression inside a loop and an aggregate outside.
        """
        sql = _TOKEN.sub(lambda token: self._as_sql(token, in_loop), expression)
        try:
            value = expr(sql)
            analyzed = (
                self._rows.select(value, self._order_by)
                if in_loop
                else self._rows.agg(value)
            )
            dtype = analyzed.dtypes[0][1]
        except AnalysisException as error:
            location = "inside" if in_loop else "outside"
            raise TemplateError(
                f"{expression.strip()!r} has no value {location} a loop"
            ) from error
        if in_loop:
            return value, dtype
        name = f"total_{len(self.totals)}"
        self.totals.append(value.alias(name))
        return col("_totals")[name], dtype

    def _as_sql(self, token: re.Match[str], in_loop: bool) -> str:
        name = token["name"]
        if token["text"]:
            return f" r{token['text']}"
        if name and name.lower() in KEYWORDS | FUNCTIONS:
            return name
        if name in self._values:
            return f"`{name}`" if in_loop else f"first(`{name}`)"
        scope, _, column = (name or "").partition(".")
        if column in self._fields and scope == "row":
            return f"`{column}`"
        if column in self._fields and scope == "first" and not in_loop:
            return f"min_by(`{column}`, `{self._order_by}`)"
        raise TemplateError(
            f"{token.group()!r} is not a field or function that can be used here"
        )
