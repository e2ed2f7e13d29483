"""String cleaning and templating."""

from __future__ import annotations

from string import Formatter

from plumbline.functions.sql import literal

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: str) -> str:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def fill_template(template: str, **values: str) -> str:
    """Replace each ``{name}`` placeholder with an expression. Values are never re-expanded."""
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        if text:
            parts.append(literal(text))
        if name:
            parts.append(values[name])
    return f"concat({', '.join(parts)})"
