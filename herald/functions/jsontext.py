"""JSON text escaped the way the campaign API writes it.

``to_json`` already escapes quotes, backslashes and control characters.
The API's encoding differs in two ways, fixed up here: it writes the hex
digits of ``\\u00XX`` escapes in lower case, and it also escapes ``<``, ``>``,
``&``, U+2028 and U+2029. Structural JSON never contains those characters, so
the fix-ups only touch string contents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An escape sequence starts after an even number of backslashes.
_ESCAPE_START = r"(?<!\\)((?:\\\\)*)\\u00"

# Control characters whose escapes contain a hex letter (the others are digits
# only or have short forms such as \n).
_UPPER_HEX_ESCAPES = ("0B", "0E", "0F", "1A", "1B", "1C", "1D", "1E", "1F")

# Characters the API escapes although JSON does not require it (safe inside HTML).
_EXTRA_ESCAPES = (("<", "\\u003c"), (">", "\\u003e"), ("&", "\\u0026"), (" ", "\\u2028"), (" ", "\\u2029"))


def service_json(json_text: Column) -> Column:
    out = json_text
    for code in _UPPER_HEX_ESCAPES:
        out = F.regexp_replace(out, _ESCAPE_START + code, "$1\\\\u00" + code.lower())
    for char, escaped in _EXTRA_ESCAPES:
        out = F.replace(out, F.lit(char), F.lit(escaped))
    return out
