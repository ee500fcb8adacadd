"""Column expressions for splitting text into terms and folding case.

A term is either a *word run* or a *gap*.  A word run starts with a Unicode
letter, decimal digit or underscore and continues with those or with
nonspacing marks, so ``cafe`` + U+0301 + ``s`` stays one run.  A gap is the
text between runs with the spaces, tabs, vertical tabs and form feeds that
touch a run removed; what remains of a gap (punctuation, or whitespace that
touches no run) is a term too.  No term crosses a line end.

The split is expressed as one ``regexp_replace`` that puts every word run on a
line of its own, followed by a ``split`` at line ends.  Both run inside the JVM
and inside whole-stage code generation; no Python touches the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that start a word run, and those that may continue it.
WORD_START = r"\p{L}\p{Nd}_"
WORD_CONTINUE = r"\p{L}\p{Nd}\p{Mn}_"
# Horizontal whitespace that is removed where it touches a word run.
EDGE_SPACE = r"[ \t\x0B\f]*"
# A word run with the horizontal whitespace on either side of it.
WORD_RUN_PATTERN = EDGE_SPACE + "([" + WORD_START + "][" + WORD_CONTINUE + "]*)" + EDGE_SPACE
LINE_BREAKS = r"[\r\n]+"

# Unicode letters whose lower case under Java's String.toLowerCase differs from
# the per-code-point (simple) mapping: dotted capital I becomes "i" plus a
# combining dot, and capital sigma becomes final sigma at the end of a word.
# Mapping them first makes `lower` fold one code point at a time.
FULL_CASE_SPECIALS = "İΣ"
SIMPLE_LOWER_OF_SPECIALS = "iσ"


def term_array(text: Column | str) -> Column:
    """Array of the terms of ``text`` in order; ``[""]`` for text without terms.

    Line ends (``\\n``, ``\\r\\n``, ``\\r``) separate terms, so a whole multi-line
    text gives the same terms as its lines one at a time.  Null text gives null.
    """
    marked = F.regexp_replace(text, WORD_RUN_PATTERN, "\n$1\n")
    return F.split(F.btrim(marked, F.lit("\r\n")), LINE_BREAKS)


def fold_case(term: Column | str) -> Column:
    """Locale-independent lower case, one code point at a time."""
    return F.lower(F.translate(term, FULL_CASE_SPECIALS, SIMPLE_LOWER_OF_SPECIALS))


def has_word_char(term: Column | str) -> Column:
    """True when ``term`` holds a Unicode letter, decimal digit or underscore."""
    return F.col(term).rlike("[" + WORD_START + "]") if isinstance(term, str) else term.rlike(
        "[" + WORD_START + "]"
    )


def log10_tf(n: Column | str) -> Column:
    """Log-scaled term frequency ``1 + log10(n)`` for a count ``n >= 1``."""
    return F.lit(1.0) + F.log10(n)


def idf(n_docs: Column | str, df: Column | str) -> Column:
    """Inverse document frequency ``log10(1 + N / df)`` with real division."""
    n = F.col(n_docs) if isinstance(n_docs, str) else n_docs
    d = F.col(df) if isinstance(df, str) else df
    return F.log10(F.lit(1.0) + n.cast("double") / d.cast("double"))
