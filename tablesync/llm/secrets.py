"""Find credentials in texts: a trigram index narrows down the documents, regexes confirm.

From each rule's regex comes a Boolean query over trigrams that any match must contain: every
run of literal text gives a clause, its alternatives are joined by OR and the trigrams of one by AND.
The index lists, for each trigram that some rule asks for, the documents that contain it; joining
the posting lists with the queries leaves each rule its candidates, and only those are searched with
its regex. A rule without such a run is searched for in every text. All of it is DataFrame
operations.

Spans count code points and exclude their end; of one kind they are leftmost and don't overlap. A NULL
text has none, like an empty one. Repeated rows each get their own spans; rows that share a key
share candidates, which the regexes sort out. An existing column ``secrets`` is replaced.
"""

from __future__ import annotations

import re._constants as kinds
import re._parser as parser
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.key_filter import parted
from tablesync.session import checkpoint_root


class Rule(NamedTuple):
    kind: str
    pattern: str  # read alike by Python and Java
    value: int = 0  # the group that must be long enough
    least: int = 0


#: In this order where two begin at the same character.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abps]-[A-Za-z0-9-]{10,}"),
    Rule("maps", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    Rule("signed", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
#: Strings that one run of literal text may stand for, beyond which it is cut.
MOST_ALTERNATIVES = 32


def _strings(items) -> set[str] | None:
    """All strings that these parts of a regex match, in lower case, or None if they are too many."""
    found = {""}
    for op, arg in items:
        if op is kinds.LITERAL:
            more = {chr(arg).lower()}
        elif op is kinds.SUBPATTERN:
            more = _strings(arg[-1])
        elif op is kinds.BRANCH:
            each = [_strings(branch) for branch in arg[1]]
            more = None if None in each else set().union(*each)
        elif op is kinds.IN and all(kind is kinds.LITERAL for kind, _ in arg):
            more = {chr(code).lower() for _, code in arg}
        elif op is kinds.MAX_REPEAT and arg[1] == 1:
            more = _strings(arg[2])
            more = more and more | ({""} if arg[0] == 0 else set())
        else:
            more = None
        if more is None or len(found) * len(more) > MOST_ALTERNATIVES:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Clauses that all hold for a text with a match; of a clause's trigram sets one is all there."""
    runs, run = [], {""}
    for item in [*parser.parse(pattern), None]:
        more = item and _strings([item])
        if more and len(run) * len(more) <= MOST_ALTERNATIVES:
            run = {a + b for a, b in product(run, more)}
        else:
            runs, run = [*runs, run], more or {""}
    clauses = [{frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run} for run in runs if min(map(len, run)) >= 3]
    # An alternative that asks for more than another one adds nothing.
    return [sorted((a for a in clause if not any(b < a for b in clause)), key=sorted) for clause in clauses]


def candidates(docs: DataFrame, queries: dict[int, list[list[frozenset[str]]]]) -> DataFrame:
    """``_key`` and ``_rules``: the rules whose trigrams a document has, for documents with any."""
    terms = [(gram, rule, c, a, len(grams), len(query)) for rule, query in queries.items()
             for c, clause in enumerate(query) for a, grams in enumerate(clause) for gram in sorted(grams)]
    names = ("gram", "rule", "clause", "alternative", "grams", "clauses")
    wanted = docs.sparkSession.range(1).select(F.inline(F.array(
        *[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, term)]) for term in terms])))
    grams = F.array(*[F.lit(g) for g in sorted({t[0] for t in terms})])
    postings = docs.select("_key", F.lower("_text").alias("low")).select(
        "_key", F.explode(F.filter(grams, lambda g: F.contains(F.col("low"), g))).alias("gram"))
    # The terms are a few dozen rows, fixed by the rules.
    return (postings.join(F.broadcast(wanted), "gram")
            .groupBy("_key", "rule", "clause", "alternative", "grams", "clauses").agg(F.count("*").alias("n"))
            .filter("n >= grams")
            .groupBy("_key", "rule", "clauses").agg(F.size(F.collect_set("clause")).alias("n")).filter("n = clauses")
            .groupBy("_key").agg(F.collect_set("rule").alias("_rules")))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Start, order of the kind, end and kind of each match that is long enough."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(rule.value)) if rule.value else found
    each = F.arrays_zip(found.alias("found"), value.alias("value"),
                        F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found)).alias("gap"))
    kind = "array<struct<start:int,order:int,end:int,kind:string>>"

    def step(so_far: Column, match: Column) -> Column:
        start = so_far["at"] + F.length(match["gap"])
        end = start + F.length(match["found"])
        span = F.array(F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind")))
        out = F.when(F.length(match["value"]) >= rule.least, F.concat(so_far["out"], span.cast(kind))).otherwise(so_far["out"])
        return F.struct(end.alias("at"), out.alias("out"))

    none = F.array().cast(kind)
    start = F.struct(F.lit(0).alias("at"), none.alias("out"))
    return F.when(text.rlike(rule.pattern), F.aggregate(each, start, step, lambda x: x["out"])).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of ``docs``, and ``secrets``: start, end and kind of each span, by start and rule."""
    docs = docs.drop("secrets") if text != "secrets" else docs
    rows = docs.withColumns({"_key": F.col(key), "_text": F.coalesce(F.col(text), F.lit(""))})
    queries = {i: query for i, rule in enumerate(rules) if (query := trigram_query(rule.pattern))}
    if queries:
        checkpoint_root(docs.sparkSession)
        likely = candidates(rows, queries).withColumnRenamed("_key", "_found").checkpoint()
        # Only texts that a rule may match are shuffled.
        some, others = parted(rows, F.xxhash64("_key"), likely.select(F.xxhash64("_found").alias("hash")))
        rows = some.join(likely, F.col("_key").eqNullSafe(F.col("_found")), "left").unionByName(others, allowMissingColumns=True)
    spans = [F.when(F.array_contains("_rules", i), _spans(F.col("_text"), rule, i)).otherwise(F.array())
             if i in queries else _spans(F.col("_text"), rule, i) for i, rule in enumerate(rules)]
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns], F.array_sort(F.concat(*spans)).alias("secrets"))


def redact(found: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Put ``mark`` in the place of every span, overlapping ones together, and drop ``secrets``."""
    column = F.col(text)

    def step(so_far: Column, span: Column) -> Column:
        fresh = span["start"] >= so_far["at"]
        before = column.substr(so_far["at"] + 1, span["start"] - so_far["at"])
        return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(so_far["out"], before, F.lit(mark))).otherwise(so_far["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    whole = F.aggregate("secrets", start, step, lambda x: F.concat(x["out"], column.substr(x["at"] + 1, F.length(column))))
    return found.withColumn(text, F.when(F.size("secrets") > 0, whole).otherwise(column)).drop("secrets")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each basic kind, a digest of their spans, and all spans."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    return found.select("doc_id", *[count(r.kind) for r in BASE_RULES],
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
