"""Reading SQL statements: a normal form, their kind, and the tables they use.

All of it is built-in functions over the text column. Digest texts have their literals
replaced by question marks. White space is U+0009 to U+000D and U+0020; only A-Z change case.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetmetrics.functions.patterns import fold_ascii

SPACE = r"[\x09-\x0D\x20]"
COMMENT = r"/\*(?s:.*?)\*/"
LETTER = r"[\p{L}\p{N}_]"

WRITES = ["insert", "update", "delete", "replace"]


def normal_form(text: Column) -> Column:
    """Text without comments, spare spaces, case differences and list lengths."""
    steps = [
        (COMMENT, " "),
        (SPACE + "+", " "),
        (" ?([(),=<>]) ?", "$1"),
        (r"\?(?:,\?)++", "?"),
    ]
    text = F.regexp_replace(text, *map(F.lit, steps[0]))
    text = reduce(lambda t, s: F.regexp_replace(t, *map(F.lit, s)), steps[1:3], fold_ascii(text))
    return F.regexp_replace(F.btrim(text, F.lit(" ")), *map(F.lit, steps[3]))


def _words(*words: str) -> str:
    """Pattern of consecutive whole words in any case."""
    return f"(?i)(?<!{LETTER})" + f"{SPACE}+".join(words) + f"(?!{LETTER})"


def statement_kind(text: Column) -> Column:
    """``write``, ``read``, or NULL for statements that are neither or lock what they read.

    A SELECT with FOR UPDATE counts as a write: only a writer can serve it.
    """
    start = f"^(?:{SPACE}+|{COMMENT})*+[^\\p{{L}}\\p{{N}}_]*({LETTER}+)"
    first = fold_ascii(F.regexp_extract(text, start, 1))
    shares = F.rlike(text, F.lit(_words("for", "share"))) | F.rlike(text, F.lit(_words("lock", "in", "share", "mode")))
    updates = F.rlike(text, F.lit(_words("for", "update")))
    return F.when(first.isin(WRITES) | ((first == "select") & updates), F.lit("write")).when(
        (first == "select") & ~shares, F.lit("read")
    )


_NAME = r"(?:`[^`]+`|\"[^\"]+\"|[\p{L}\p{N}_$]+)"
_QUALIFIED = rf"{_NAME}(?:\s*\.\s*{_NAME})*"
# Comments and strings match without the group, so they give empty tokens.
_TOKENS = rf"{COMMENT}|--\s[^\n]*|#[^\n]*|'(?:[^'\\]++|\\.|'')*+'|({_QUALIFIED}|[(),;])"

# Words that may stand between a clause's keyword and its first table.
_BEFORE_TABLE = ["into", "table", "if", "not", "exists", "ignore", "low_priority", "high_priority", "delayed", "quick",
                 "lateral"]
# Words that end a list of tables.
_AFTER_TABLES = ["where", "set", "values", "value", "group", "order", "having", "limit", "window", "for", "lock", "union",
                 "except", "intersect"]
_NO_TABLE = ["dual", "json_table"]

# What the innermost open parenthesis, or the statement itself, is in the middle of.
_START, _CTE, _DELETE, _QUERY, _EXPRESSION = "s", "c", "d", "q", "e"
_READ, _AFTER_READ, _WRITE, _AFTER_WRITE = "r", "a", "w", "b"


def tables_used(text: Column) -> Column:
    """Array of ``(name, access)`` for the tables of a statement, ``access`` ``read`` or ``write``.

    One pass over the words keeps, for every open parenthesis, whether a table name comes
    next. So subqueries, joins, comma lists and derived tables are followed, while aliases,
    columns, quoted or commented text and the FROM inside a function such as EXTRACT are not
    taken for tables, nor are names that a WITH clause defines. All tables that an UPDATE or
    DELETE lists outside subqueries count as written. Names keep their spelling and quotes.
    """
    tokens = F.filter(F.regexp_extract_all(text, F.lit(_TOKENS), F.lit(1)), lambda t: t != "")

    def step(state: Column, token: Column) -> Column:
        word = fold_ascii(token)
        top, below = F.substring(state["open"], 1, 1), F.substring(state["open"], 2, 1 << 20)
        starts, expects = top.isin(_START, _CTE), top.isin(_READ, _WRITE)
        after = F.translate(top, _READ + _WRITE, _AFTER_READ + _AFTER_WRITE)
        again = F.translate(top, _AFTER_READ + _AFTER_WRITE, _READ + _WRITE)
        is_name = ~token.isin("(", ")", ",", ";")
        names_table = expects & is_name & ~word.isin("select", *_BEFORE_TABLE, *_NO_TABLE)
        state_after = (
            F.when(token == ";", F.lit(_START))
            .when(token == "(", F.concat(F.when(expects, top).otherwise(F.lit(_EXPRESSION)), after, below))
            .when(token == ")", F.when(below == "", top).otherwise(below))
            .when(word == "select", F.concat(F.lit(_QUERY), below))
            .when(starts & word.isin("insert", "replace", "update", "table"), F.concat(F.lit(_WRITE), below))
            .when(starts & (word == "delete"), F.concat(F.lit(_DELETE), below))
            .when(starts & (word == "with"), F.concat(F.lit(_CTE), below))
            .when(starts & (word == "show"), F.concat(F.lit(_EXPRESSION), below))
            .when((word == "from") & (top == _DELETE), F.concat(F.lit(_WRITE), below))
            .when((word == "from") & top.isin(_QUERY, _AFTER_READ), F.concat(F.lit(_READ), below))
            .when(word.isin(",", "join", "straight_join"), F.concat(again, below))
            .when(names_table | word.isin(_NO_TABLE), F.concat(after, below))
            .when(word.isin(_AFTER_TABLES) & top.isin(_AFTER_READ, _AFTER_WRITE), F.concat(F.lit(_QUERY), below))
            .otherwise(state["open"])
        )
        table = F.struct(token.alias("name"), F.when(top == _WRITE, F.lit("write")).otherwise(F.lit("read")).alias("access"))
        defines = (top == _CTE) & is_name & ~word.isin("as", "recursive", "with", "select", *WRITES)
        return F.struct(
            state_after.alias("open"),
            F.when(names_table, F.array_append(state["found"], table)).otherwise(state["found"]).alias("found"),
            F.when(defines, F.array_append(state["defined"], word)).otherwise(state["defined"]).alias("defined"),
        )

    nothing = F.struct(
        F.lit(_START).alias("open"),
        F.array().cast("array<struct<name:string,access:string>>").alias("found"),
        F.array().cast("array<string>").alias("defined"),
    )
    return F.aggregate(
        tokens, nothing, step,
        lambda s: F.array_distinct(F.filter(s["found"], lambda t: ~F.array_contains(s["defined"], fold_ascii(t["name"])))),
    )


def name_parts(name: Column) -> Column:
    """The parts of a qualified name without their quotes."""
    return F.transform(
        F.regexp_extract_all(name, F.lit(f"({_NAME})"), F.lit(1)), lambda p: F.btrim(p, F.lit('`"'))
    )
