"""Credentials in documents, found through a trigram index.

Each rule is a regular expression. The text of a match must contain certain runs of three
characters; ``required_trigrams`` derives them as a Boolean query. An inverted index lists
the documents that hold each needed trigram, queries combine its lists, and only documents
that satisfy a rule's query meet its expression. Rules without mandatory trigrams meet every
document. All of it is built-in Spark functions.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import product

# Python has no public access to parsed expressions; these modules may change with a release.
from re import _constants as kinds
from re import _parser as regex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.sources.workdir import run_folder


@dataclass(frozen=True)
class Rule:
    name: str
    pattern: str
    #: A match counts if this group has at least so many characters.
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2, least=12,
    ),
    Rule("access", "AKIA[A-Z0-9]+", least=18),
    Rule("hex", "[0-9a-f]{16,}"),
)

MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("hosting_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)

#: Documents of so many consecutive ids share posting lists, which bounds their length.
ID_BLOCK = 1024
#: Alternatives beyond this number are not spelled out.
MOST_STRINGS = 64

#: Lengths that are added up one after another, in texts with many matches.
STRETCH = 256

#: Marks the ends of matches while they are located; no rule matches it.
MARK, OTHER_MARK = "\u0001", "\u0002"

#: All clauses must hold; a clause holds if all trigrams of one of its sets are present.
TrigramQuery = list[set[frozenset[str]]]


def required_trigrams(pattern: str) -> TrigramQuery:
    """Lower-case trigrams that any match must contain; an empty query if there are none."""
    clauses: TrigramQuery = []

    def close(strings: set[str]) -> set[str]:
        """End a stretch of known text and turn it into a clause."""
        if all(len(s) >= 3 for s in strings):
            sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
            clauses.append({s for s in sets if not any(other < s for other in sets)})
        return {""}

    def spelled(items) -> set[str] | None:
        """All strings that the items match, if they are few."""
        found = {""}
        for kind, value in items:
            if kind is kinds.LITERAL:
                options = {chr(value).lower()}
            elif kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
                options = {chr(v).lower() for _, v in value}
            elif kind is kinds.SUBPATTERN:
                options = spelled(value[3])
            elif kind is kinds.BRANCH:
                each = [spelled(b) for b in value[1]]
                options = None if None in each else set().union(*each)
            elif kind is kinds.MAX_REPEAT and value[1] <= 5:
                one = spelled(value[2])
                options = one and {"".join(p) for n in range(value[0], value[1] + 1) for p in product(one, repeat=n)}
            else:
                options = None
            if options is None or len(found) * len(options) > MOST_STRINGS:
                return None
            found = {a + b for a in found for b in options}
        return found

    stretch = {""}
    for item in regex.parse(pattern):
        options = spelled([item])
        if options is None or len(stretch) * len(options) > MOST_STRINGS:
            stretch = close(stretch)
            stretch = options or stretch
        else:
            stretch = {a + b for a in stretch for b in options}
    close(stretch)
    return clauses


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: ``block, trigram, ids`` for each of ``trigrams`` that a block uses.

    Letters match in either case. Null ids are not indexed.
    """
    lowered = docs.filter("doc_id IS NOT NULL").select("doc_id", F.lower("text").alias("_low"))
    present = F.array_compact(F.array(*(F.when(F.contains("_low", F.lit(t)), F.lit(t)) for t in trigrams)))
    held = lowered.select("doc_id", F.explode(present).alias("trigram"))
    block = F.floor(F.col("doc_id") / ID_BLOCK).alias("block")
    return held.groupBy(block, "trigram").agg(F.collect_set("doc_id").alias("ids"))


def _answer(query: TrigramQuery, lists: Column) -> Column:
    """Ids of a block that satisfy a query, from its posting lists by trigram."""
    def ids(trigram: str) -> Column:
        return F.coalesce(lists[trigram], F.array().cast("array<long>"))

    clauses = [reduce(F.array_union, [reduce(F.array_intersect, map(ids, sorted(s))) for s in sorted(c, key=sorted)]) for c in query]
    return reduce(F.array_intersect, clauses)


def find_candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc_id, rules`` for documents that satisfy the query of any rule that has one.

    Bit ``k`` of ``rules`` stands for the rule at position ``k``. Stored with the index in
    the session's shared folder, so that the next join knows the size.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "trigrams")
    queries = {k: q for k, r in enumerate(rules) if (q := required_trigrams(r.pattern))}
    trigrams = sorted({t for q in queries.values() for clause in q for s in clause for t in s})
    if not trigrams:
        return spark.createDataFrame([], "doc_id long, rules long")
    trigram_postings(docs, trigrams).write.parquet(f"{folder}/postings")
    blocks = spark.read.parquet(f"{folder}/postings").groupBy("block").agg(
        F.map_from_entries(F.collect_list(F.struct("trigram", "ids"))).alias("lists")
    )
    def ruled(ids: Column, rule: int) -> Column:
        return F.transform(ids, lambda i: F.struct(i.alias("doc_id"), F.lit(1 << rule).cast("long").alias("rule")))

    found = [ruled(_answer(query, F.col("lists")), k) for k, query in queries.items()]
    answers = blocks.select(F.explode(F.concat(*found)).alias("_")).select("_.*")
    answers.groupBy("doc_id").agg(F.bit_or("rule").alias("rules")).write.parquet(f"{folder}/candidates")
    return spark.read.parquet(f"{folder}/candidates")


def _running(sizes: Column) -> Column:
    """The sum of all values before each one."""
    start = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("sums"))
    return F.aggregate(
        sizes, start,
        lambda s, x: F.struct((s["total"] + x).alias("total"), F.array_append(s["sums"], s["total"]).alias("sums")),
        lambda s: s["sums"],
    )


def _starts(sizes: Column) -> Column:
    """As ``_running``, for long arrays: inside stretches, and over the sums of stretches.

    Appending copies an array, so only short ones are built that way.
    """
    stretches = F.transform(
        F.sequence(F.lit(1), F.size(sizes), F.lit(STRETCH)), lambda k: F.slice(sizes, k, F.lit(STRETCH))
    )
    return F.transform(F.array(stretches), lambda parts: F.flatten(F.zip_with(
        F.transform(parts, _running),
        _running(F.transform(parts, lambda p: F.aggregate(p, F.lit(0), lambda a, b: a + b))),
        lambda sums, before: F.transform(sums, lambda s: s + before),
    )))[0]


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """``start, kind, end`` of the rule's matches, in code points, end exclusive."""
    marked = F.regexp_replace(F.replace(text, F.lit(MARK), F.lit(OTHER_MARK)), F.lit(rule.pattern), F.lit(f"{MARK}$0{MARK}"))
    # Every second part is a match. Matches only need the lengths of the parts before them.
    located = F.transform(
        F.array(F.split(marked, MARK, -1)),
        lambda parts: F.transform(
            F.array(_starts(F.transform(parts, lambda p: F.length(p)))),
            lambda starts: F.filter(
                F.transform(
                    F.sequence(F.lit(2), F.size(parts) - 1, F.lit(2)),
                    lambda k: F.struct(
                        F.element_at(starts, k).alias("start"),
                        F.lit(order).alias("kind"), F.element_at(parts, k).alias("match"),
                    ),
                ),
                lambda m: F.length(F.regexp_extract(m["match"], rule.pattern, rule.group)) >= rule.least,
            ),
        )[0],
    )[0]
    return F.transform(located, lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), (m["start"] + F.length(m["match"])).alias("end")))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``doc_id`` and an array column of spans for each rule, for every row of ``docs``.

    Matches of a rule are leftmost and don't overlap; those that are too short are dropped
    afterwards. Null texts have none. Repeated ids are each searched whole.
    """
    indexed = sum(1 << k for k, r in enumerate(rules) if required_trigrams(r.pattern))
    candidates = find_candidates(docs, rules).withColumnRenamed("doc_id", "_id")
    joined = docs.select("doc_id", "text").join(candidates, F.col("doc_id") == F.col("_id"), "left")
    mask = F.when(F.isnull("doc_id"), F.lit(indexed)).otherwise(F.coalesce("rules", F.lit(0)))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    columns = []
    for k, rule in enumerate(rules):
        search = F.rlike("text", F.lit(rule.pattern))
        if indexed >> k & 1:
            search = (mask.bitwiseAND(F.lit(1 << k)) != 0) & search
        columns.append(F.when(search, _spans(F.col("text"), rule, k)).otherwise(none).alias(rule.name))
    return joined.select("doc_id", *columns)


def describe(spans: list[str], rules: tuple[Rule, ...]) -> Column:
    """Spans of several columns as ``kind:start:end``, by start and then by rule, comma-joined."""
    names = F.array(*(F.lit(r.name) for r in rules))
    ordered = F.array_sort(F.concat(*spans))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Numbers, digest and places of the secrets in every stored document."""
    rules = BASE_RULES + MORE_RULES
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"), rules)
    base = [r.name for r in BASE_RULES]
    return found.select(
        "doc_id", *(F.size(name).cast("long").alias(f"n_{name}") for name in base),
        F.sha2(describe(base, rules), 256).alias("base_sha256"), describe([r.name for r in rules], rules).alias("spans"),
    )
