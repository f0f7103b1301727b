"""Secret scans of a corpus with a trigram index.

Every rule is a regular expression. From it follows a Boolean query: the text of
a match must hold all trigrams of at least one of the rule's literal branches.
The index lists, for each trigram that any rule asks for, the documents that hold
it. Intersecting the lists leaves few candidates, and only these are searched
with the expression. A rule without mandatory trigrams searches every document.

Everything runs as DataFrame functions; Python only reads the rules.
"""

from __future__ import annotations

import re._constants as ops
import re._parser as parser
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A rule with more literal branches than this counts as one without trigrams.
MOST_BRANCHES = 64


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds a secret whose group ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


#: Written so that Java's and Python's expressions agree: no flags, no lookaround.
def _any_case(text: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in text)


KEYS = "|".join(_any_case(k) for k in ("password", "passwd", "secret", "token")) + "|" + _any_case("api") + "_?" + _any_case("key")
RULES = (
    Rule("assign", f"({KEYS})[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 12, 2),
    Rule("access", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "[0-9a-f]{16,}", 16),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("hosting_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def _branches(tree) -> list[list[str]]:
    """The literal runs that a match must hold, for each way through the expression."""
    ways = [[""]]
    for op, value in tree:
        if op is ops.LITERAL:
            ways = [[*w[:-1], w[-1] + chr(value)] for w in ways]
            continue
        if op is ops.IN and len({chr(v).lower() for o, v in value if o is ops.LITERAL}) == 1 and all(o is ops.LITERAL for o, _ in value):
            ways = [[*w[:-1], w[-1] + chr(value[0][1]).lower()] for w in ways]
            continue
        if op is ops.SUBPATTERN:
            inner = _branches(value[-1])
        elif op is ops.BRANCH:
            inner = [way for branch in value[1] for way in _branches(branch)]
        elif op is ops.MAX_REPEAT and value[:2] == (0, 1):
            inner = [[""], *_branches(value[2])]
        elif op is ops.MAX_REPEAT and value[0] > 0:
            inner = [["", *way, ""] for way in _branches(value[2])]
        else:
            inner = [["", ""]]
        ways = [[*w[:-1], w[-1] + i[0], *i[1:]] for w in ways for i in inner]
        if len(ways) > MOST_BRANCHES:
            return [["", ""]]
    return ways


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; a match holds all of at least one set. Empty: no trigram is mandatory."""
    runs = _branches(parser.parse(pattern))
    sets = {frozenset(r.lower()[i : i + 3] for r in way for i in range(len(r) - 2)) for way in runs}
    return [] if frozenset() in sets else sorted(sets, key=sorted)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Where the rule's matches stand, in characters: array of (start, kind order, end, kind).

    The text between matches and the matches themselves are known; their lengths add up to the places.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else found
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("match"), checked.alias("value"))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.length(piece["value"]) >= rule.least
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(empty)


def candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc_id, text_hash, kinds``: the rules whose trigram query a document meets."""
    queries = [(r.kind, branch, gram, len(grams)) for r in rules for branch, grams in enumerate(trigram_query(r.pattern)) for gram in grams]
    wanted = documents.sparkSession.createDataFrame(queries, "kind string, branch int, gram string, needed int")
    text = F.lower("text")
    held = F.filter(F.array(*[F.lit(g) for g in sorted({q[2] for q in queries})]), lambda gram: F.contains(F.col("folded"), gram))
    postings = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), text.alias("folded")).select(
        "doc_id", "text_hash", F.explode(held).alias("gram")).distinct()
    met = postings.join(F.broadcast(wanted), "gram").groupBy("doc_id", "text_hash", "kind", "branch").agg(
        F.count(F.lit(1)).alias("held"), F.first("needed").alias("needed")).filter("held = needed")
    return met.groupBy("doc_id", "text_hash").agg(F.collect_set("kind").alias("kinds"))


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of (start, rank, end, kind).

    ``start`` and ``end`` count characters from 0, the end exclusive; ``rank`` is the
    rule's place in ``rules``. Spans are ordered by start, then rank. A rule's matches
    never overlap, and a match that is too short still uses up its text. Null and empty
    texts have no spans. Repeated rows each get their result.
    """
    indexed = tuple(r for r in rules if trigram_query(r.pattern))
    found = candidates(documents, indexed).withColumnRenamed("doc_id", "of_doc").withColumnRenamed("text_hash", "of_text")
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("text_hash"))
    rows = rows.join(found, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_text")), "left")
    text = F.col("text")
    parts = [
        F.when(F.array_contains("kinds", r.kind), _spans(text, r, i)) if r in indexed else _spans(text, r, i)
        for i, r in enumerate(rules)]
    parts = [F.coalesce(p, F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")) for p in parts]
    return rows.select("doc_id", F.array_sort(F.concat(*parts)).alias("spans"))
