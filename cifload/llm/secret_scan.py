"""Scanning documents for secrets with a trigram inverted index.

A rule's regular expression implies which three-letter sequences a matching text must hold. One pass over
the corpus writes postings for those trigrams only; intersecting them gives the few candidates of each
rule, and just these are searched with the expression. A rule without mandatory trigrams, such as a run
of hexadecimal digits, searches every text.

Defined cases: a null text is empty; spans count code points and do not overlap within a kind; repeated
rows each get their own result.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cifload.llm.staging import staged


_SPANS = "array<struct<start: long, order: int, end: long, kind: string>>"


@dataclass(frozen=True)
class Rule:
    """`pattern` with at least `least` characters in `group`; shorter matches are dropped afterwards."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: The kinds that are always counted, in order of precedence.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Published formats of well-known credentials.
EXTRA_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("map_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def mandatory_trigrams(pattern: str, most: int = 64) -> list[list[frozenset[str]]]:
    """What a matching text must hold, lower-cased: for each clause, all trigrams of one alternative.
    No clause means that nothing is mandatory."""
    clauses: list[list[frozenset[str]]] = []

    def flush(texts: set[str]) -> None:
        options = {frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in texts}
        if all(options):
            clauses.append([o for o in options if not any(other < o for other in options)])

    def characters(node) -> set[str] | None:
        """The few characters a set may match, or None."""
        found: set[str] = set()
        for kind, value in node:
            if kind is op.LITERAL:
                found.add(chr(value).lower())
            elif kind is op.RANGE and value[1] - value[0] < 8:
                found |= {chr(c).lower() for c in range(value[0], value[1] + 1)}
            else:
                return None
        return found if len(found) <= 8 else None

    def fixed(tree) -> set[str] | None:
        """All texts a part can match if these are few, else None."""
        texts = {""}
        for kind, value in tree:
            if kind is op.LITERAL:
                more = {chr(value).lower()}
            elif kind is op.IN:
                more = characters(value)
            elif kind is op.SUBPATTERN:
                more = fixed(value[3])
            elif kind is op.BRANCH:
                parts = [fixed(p) for p in value[1]]
                more = None if None in parts else set().union(*parts)
            elif kind is op.MAX_REPEAT and value[1] == 1:
                more = fixed(value[2])
                more = None if more is None else more | {""}
            else:
                more = None
            if more is None or len(texts) * len(more) > most:
                return None
            texts = {a + b for a, b in product(texts, more)}
        return texts

    run = {""}
    for node in _parser.parse(pattern):
        more = fixed([node])
        if more is None or len(run) * len(more) > most:
            flush(run)
            run = more or {""}
        else:
            run = {a + b for a, b in product(run, more)}
    flush(run)
    return clauses


def _candidates(keyed: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(key, kinds): for each text the indexed rules whose trigrams it holds."""
    spark = keyed.sparkSession
    wanted = [(r.kind, len(clauses), c, a, gram, len(option))
              for r in rules if (clauses := mandatory_trigrams(r.pattern))
              for c, options in enumerate(clauses) for a, option in enumerate(options) for gram in sorted(option)]
    grams = sorted({w[4] for w in wanted})
    low = F.lower("text")
    found = F.array_compact(F.array(*[F.when(low.contains(g), F.lit(g)) for g in grams]))
    postings = staged(keyed.select("key", F.explode(found).alias("gram")).distinct(), "postings")
    # The rules' own trigrams: a few hundred rows at most.
    query = F.broadcast(spark.createDataFrame(wanted, "kind string, clauses int, clause int, option int, gram string, needed int"))
    whole = (postings.join(query, "gram").groupBy("key", "kind", "clauses", "clause", "option", "needed")
             .agg(F.count(F.lit(1)).alias("held")).where("held = needed"))
    return (whole.groupBy("key", "kind", "clauses").agg(F.countDistinct("clause").alias("met")).where("met = clauses")
            .groupBy("key").agg(F.collect_set("kind").alias("kinds")))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """All matches of a rule as (start, order, end, kind), from the lengths of the matches and of the
    text between them."""
    pattern = F.lit(rule.pattern)
    state = f"struct<at: long, found: {_SPANS}>"
    steps = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
                         F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(F.regexp_extract_all(text, pattern, F.lit(0)))).alias("gap"))

    def step(s: Column, m: Column) -> Column:
        start = s["at"] + F.length(m["gap"])
        end = start + F.length(m["hit"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.when(F.length(m["value"]) >= rule.least, F.array(span)).otherwise(F.array().cast(_SPANS))
        return F.struct(end.alias("at"), F.concat(s["found"], kept).alias("found")).cast(state)

    start = F.struct(F.lit(0).alias("at"), F.array().alias("found")).cast(state)
    return F.aggregate(steps, start, step, lambda s: s["found"])


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, extra: tuple[Rule, ...] = EXTRA_RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, the number of matches of each base kind, base_spans and spans (those
    of all kinds) as `kind:start:end` in order of start, joined by commas."""
    rules = BASE_RULES + tuple(extra)
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(F.col(id_column), text).alias("key"))
    kinds = _candidates(keyed, rules)
    none = F.array().cast(_SPANS)
    scanned = keyed.join(kinds, "key", "left")
    for i, rule in enumerate(rules):
        due = F.array_contains("kinds", rule.kind) if mandatory_trigrams(rule.pattern) else F.col("text").rlike(rule.pattern)
        scanned = scanned.withColumn(rule.kind, F.when(due, _spans(F.col("text"), rule, i)).otherwise(none))
    base = F.array_sort(F.concat(*[F.col(r.kind) for r in BASE_RULES]))
    return scanned.select(F.col("id").alias(id_column), *[F.size(r.kind).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES],
                          _joined(base).alias("base_spans"), _joined(F.array_sort(F.concat(*[F.col(r.kind) for r in rules]))).alias("spans"))
