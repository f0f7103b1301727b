"""Column expressions for templates, phones and searches.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Template placeholders and the customer field each one is replaced with, in
# the order the passes run. Text inserted by one pass is seen only by the
# passes after it, so the order is part of the result.
TEMPLATE_TOKENS = (
    ("{first_name}", "firstname"),
    ("{last_name}", "lastname"),
    ("{phone}", "phone"),
    ("{location}", "location"),
    ("{prefered_product}", "prefered_product"),
)

# '+' then one or more ASCII digits, whitespace characters, dashes or parentheses.
PHONE_PATTERN = r"\A\+[0-9\s\-()]+\z"
PHONE_MIN_LENGTH = 8


def render_template(template: Column, fields: dict[str, Column]) -> Column:
    """Personalise ``template`` with a customer's fields.

    ``fields`` maps each customer field name of ``TEMPLATE_TOKENS`` to a
    column. Each pass replaces every literal, case-sensitive occurrence of its
    token; a NULL field renders as ''. Unknown tokens are left alone.
    """
    rendered = template
    for token, field in TEMPLATE_TOKENS:
        rendered = F.replace(rendered, F.lit(token), F.coalesce(fields[field], F.lit("")))
    return rendered


def phone_is_well_formed(phone: Column) -> Column:
    """The customer table's phone rule; NULL for a NULL phone."""
    return phone.rlike(PHONE_PATTERN) & (F.length(F.translate(phone, " -", "")) >= PHONE_MIN_LENGTH)


def is_blank(text: Column) -> Column:
    """True for '' or text made only of whitespace, Unicode's included; NULL for NULL."""
    return ~text.rlike(r"(?U)\S")


def like_contains_pattern(query: str) -> str:
    """A LIKE pattern matching values that contain ``query``.

    ``%`` and ``_`` in the query stay wildcards, as in SQL LIKE;
    a backslash is taken literally, so it is escaped for Spark's LIKE.
    """
    return "%" + query.replace("\\", "\\\\") + "%"


def no_filter(value: str | None) -> bool:
    """Optional list filters: NULL, '' and 'all' all mean "do not filter"."""
    return value is None or value == "" or value == "all"
