"""Column expressions for text: casts, tokenizers, URL titles and labels.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate index terms: space, newline, straight and curly
# apostrophes, square brackets, braces, parentheses and backslash.
INDEX_SPLIT = "[ \\n'\u2019\u2018\\[\\]{}()\\\\]"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_long(c) -> Column:
    """Text to a whole number: non-numbers give NULL, fractions truncate toward zero.

    `12500.0` gives 12500, `1.4e9` gives 1400000000, `abc`, `12,5`, `n/a` and
    empty text give NULL.  Values beyond the long range give NULL.
    """
    d = F.expr(f"try_cast({_sql(c)} as double)")
    ok = d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(9.2e18))
    return F.when(ok, d.cast("long"))


def lenient_int(c) -> Column:
    """As `lenient_long`, NULL outside the 32-bit range."""
    d = F.expr(f"try_cast({_sql(c)} as double)")
    ok = d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(2147483648.0))
    return F.when(ok, d.cast("int"))


def _sql(c) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("lenient casts take a column name")


def index_terms(text) -> Column:
    """Stemmed index terms of a text, in order.

    Split on the index separators, drop empty pieces, lower-case, remove one
    final 's' and then one final 'e', and drop pieces that become empty.
    """
    pieces = F.split(F.coalesce(col_(text), F.lit("")), INDEX_SPLIT)
    stems = F.transform(
        F.filter(pieces, lambda p: F.length(p) > 0),
        lambda p: F.regexp_replace(F.regexp_replace(F.lower(p), "s$", ""), "e$", ""))
    return F.filter(stems, lambda p: F.length(p) > 0)


def word_tokens(text) -> Column:
    """Lower-cased runs of ASCII letters, digits and underscore (empty dropped)."""
    pieces = F.split(F.lower(F.coalesce(col_(text), F.lit(""))), "[^a-z0-9_]+")
    return F.filter(pieces, lambda p: F.length(p) > 0)


def percent_decode(c) -> Column:
    """Percent-decode as UTF-8, keeping '+' and a '%' without two hex digits literally."""
    s = F.replace(col_(c), F.lit("+"), F.lit("%2B"))
    s = F.regexp_replace(s, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(s)


def wiki_title(url) -> Column:
    """Readable title of a page URL.

    The part after the last '/wiki/' (the whole path when absent), cut at the
    first '#', percent-decoded, with underscores as spaces.
    """
    u = col_(url)
    tail = F.when(F.instr(u, "/wiki/") > 0, F.substring_index(u, "/wiki/", -1)).otherwise(
        F.regexp_replace(u, "^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", ""))
    tail = F.substring_index(tail, "#", 1)
    return F.translate(percent_decode(tail), "_", " ")


def title_label(title) -> Column:
    """Label of a page title: drop the first character and everything from the
    last underscore; other underscores become spaces ('<New_York_2>' -> 'New York')."""
    t = col_(title)
    inner = F.regexp_extract(t, "^.(.*)_", 1)
    return F.translate(inner, "_", " ")


def utc_datetime_text(seconds) -> Column:
    """Epoch seconds as 'yyyy-MM-dd HH:mm:ss' in UTC, whatever the session time zone."""
    s = col_(seconds)
    day = F.floor(s / 86400)
    sec = s - day * 86400
    clock = F.format_string("%02d:%02d:%02d", (sec / 3600).cast("int"),
                            ((sec % 3600) / 60).cast("int"), (sec % 60).cast("int"))
    return F.when(s.isNotNull(),
                  F.concat(F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
                           F.lit(" "), clock))
