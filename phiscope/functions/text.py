"""Text expressions: Unicode trimming, category normalisation and path parts.

All of these are JVM-side column expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Unicode white space as Python's ``str.strip`` understands it: ASCII
#: controls \t \n \v \f \r and \x1c-\x1f, NEL, and every separator (Z*),
#: which covers the no-break spaces.
WHITESPACE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"

_EDGE_WS = rf"\A{WHITESPACE}+|{WHITESPACE}+\z"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    return F.regexp_replace(col_of(c), _EDGE_WS, "")


def lower_text(c) -> Column:
    """Lower case character by character: a Greek capital sigma gives the same letter everywhere in a word."""
    return F.lower(F.translate(col_of(c), "Σ", "σ"))


def normalize_category(c) -> Column:
    """Trimmed and lower-cased category text; NULL stays NULL."""
    return lower_text(trim_ws(c))


def base_name(path) -> Column:
    """The text after the last '/'."""
    return F.regexp_extract(col_of(path), r"(?s)([^/]*)\z", 1)


def stem(filename) -> Column:
    """File name without its last extension; a leading dot does not start one."""
    return F.regexp_extract(col_of(filename), r"(?s)\A(.+?)(\.[^.]*)?\z", 1)


def extension(filename) -> Column:
    """Text after the last '.', case kept; '' when there is none."""
    return F.regexp_extract(col_of(filename), r"(?s)\A.+\.([^.]*)\z", 1)


def stem_lower(filename) -> Column:
    return lower_text(stem(filename))


def is_blank_name(c) -> Column:
    """True for a name that is null, empty after trimming, or 'nan' in any case."""
    t = trim_ws(c)
    return col_of(c).isNull() | (t == "") | (F.lower(t) == "nan")
