"""Query-text patterns: parsing raw settings and LIKE matching.

Matching follows the proxy's SQL dialect: a pattern matches the whole text, ``%``
matches any run of characters, ``_`` exactly one, and every other character,
backslash included, only itself. Case is ignored for the ASCII letters only, so
``É`` and ``é`` differ. Spark's ``like`` treats backslash as its escape character
and ``ilike`` folds every script, so both sides are folded with ``translate`` over
A-Z and the pattern's backslashes are doubled.

Raw settings are comma-separated lists whose elements are usually single-quoted.
They are treated as data, never as SQL.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Marks separators while a setting is split. Where a setting holds the character
# itself, a letter follows it, so a mark before a comma is always one of ours.
_MARK, _SEPARATOR, _PLAIN_MARK = "\u0001", "\u0001,", "\u0001x"


def fold_ascii(col: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(col, _UPPER, _LOWER)


def like_pattern(pattern: Column) -> Column:
    """A pattern column made ready for Spark's ``like``: folded, backslashes literal."""
    return F.replace(fold_ascii(pattern), F.lit("\\"), F.lit("\\\\"))


def _literal_pattern(pattern: str) -> str:
    return pattern.translate(str.maketrans(_UPPER, _LOWER)).replace("\\", "\\\\")


def matches_any(text: Column, patterns: Iterable[str]) -> Column:
    """True when ``text`` matches one of the literal ``patterns``; NULL text is NULL."""
    folded = fold_ascii(text)
    preds = [folded.like(_literal_pattern(p)) for p in patterns]
    if not preds:
        return F.lit(False)
    out = preds[0]
    for pred in preds[1:]:
        out = out | pred
    return out


def matches_any_of(text: Column, prepared: Column) -> Column:
    """``text`` against an array column of patterns already passed through ``like_pattern``.

    Patterns that differ per row (for example per instance) are compiled per row,
    so callers keep the rows that reach this test few.
    """
    folded = fold_ascii(text)
    return F.exists(prepared, lambda p: F.like(folded, p))


def keep_by_patterns(text: Column, include: Column, exclude: Column) -> Column:
    """Filter predicate of the include and exclude lists (prepared array columns).

    An empty or NULL list filters nothing; exclusion wins; NULL text survives only
    when both lists are empty.
    """
    no_include = F.coalesce(F.size(include) == 0, F.lit(True))
    no_exclude = F.coalesce(F.size(exclude) == 0, F.lit(True))
    included = no_include | F.coalesce(matches_any_of(text, include), F.lit(False))
    not_excluded = no_exclude | (text.isNotNull() & ~F.coalesce(matches_any_of(text, exclude), F.lit(True)))
    return included & not_excluded


def setting_elements(setting: Column) -> Column:
    """A raw setting split at commas outside single quotes, each element trimmed of spaces.

    A comma is outside quotes when an even number of single quotes precede it;
    only spaces (U+0020) are trimmed. NULL stays NULL.
    """
    between_quotes = F.split(F.replace(setting, F.lit(_MARK), F.lit(_PLAIN_MARK)), "'", -1)
    marked = F.transform(
        between_quotes, lambda part, k: F.when(k % 2 == 0, F.replace(part, F.lit(","), F.lit(_SEPARATOR))).otherwise(part)
    )
    parts = F.split(F.array_join(marked, "'"), _SEPARATOR, -1)
    return F.transform(parts, lambda e: F.btrim(F.replace(e, F.lit(_PLAIN_MARK), F.lit(_MARK)), F.lit(" ")))


def patterns_of(setting: Column, elements: Column) -> Column:
    """The pattern list of a setting from its ``setting_elements``.

    NULL gives an empty array. Each element loses one enclosing pair of single
    quotes. The empty string, or an element that is empty after trimming, makes
    the setting invalid: the result is then NULL.
    """

    def unquote(e):
        enclosed = (F.length(e) >= 2) & e.startswith("'") & e.endswith("'")
        return F.when(enclosed, F.substring(e, F.lit(2), F.length(e) - 2)).otherwise(e)

    invalid = (setting == "") | F.exists(elements, lambda e: F.length(e) == 0)
    return (
        F.when(setting.isNull(), F.array().cast("array<string>"))
        .when(invalid, F.lit(None).cast("array<string>"))
        .otherwise(F.transform(elements, unquote))
    )


def parse_setting(setting: Column) -> Column:
    """Parse one raw setting into an array of patterns, in one expression.

    The same as ``patterns_of(setting, setting_elements(setting))``; jobs over a
    table compute the elements in their own projection first, so the split runs
    once per setting.
    """
    return patterns_of(setting, setting_elements(setting))


def split_setting(setting: str | None) -> list[str]:
    """Driver-side form of ``parse_setting`` for settings passed as arguments.

    Raises ``ValueError`` for an invalid setting instead of returning NULL.
    """
    if setting is None:
        return []
    if setting == "":
        raise ValueError("empty pattern setting")
    parts, cur, quoted = [], [], False
    for ch in setting:
        if ch == "'":
            quoted = not quoted
        if ch == "," and not quoted:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    parts.append("".join(cur))
    out = []
    for part in parts:
        part = part.strip(" ")
        if not part:
            raise ValueError(f"empty element in pattern setting {setting!r}")
        if len(part) >= 2 and part[0] == "'" and part[-1] == "'":
            part = part[1:-1]
        out.append(part)
    return out
