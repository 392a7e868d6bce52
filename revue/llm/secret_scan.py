"""Secrets in texts, found with a trigram index and verified by regular expression.

Every rule's pattern yields a Boolean query over trigrams: any text that
matches holds all trigrams of at least one alternative. The index lists the
texts of each trigram that some rule asks for. Intersecting these lists leaves few
texts per rule, and only they meet its pattern. A pattern without a mandatory
trigram runs over every text. All work on texts is done by built-in functions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product
from re import _parser as patterns

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revue.functions.binding import let

MAX_ALTERNATIVES = 64
BLOCK_CHARS = 1000


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a match of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The key reaches to its END line. Where that is missing, it is the headers, long base64 runs and pure base64 lines that follow.
# Possessive repeats keep long keys off the matcher's stack.
_GAP = r"""(?:[\s"'>]|\\[nr])*+"""
_KEY_BODY = (
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    rf"|(?:{_GAP}(?:Proc-Type|DEK-Info):[^\r\n\\]*+"
    rf"|(?:{_GAP}[A-Za-z0-9+/=]{{40,}}+)++(?:\x20[A-Za-z0-9+/=]++)?+"
    r"""|(?:\s|\\[nr])++[A-Za-z0-9+/=]++(?![\x20\t]*+[^\s"'\\]))*+)"""
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----" + _KEY_BODY),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
)
RULES = BASE_RULES + MORE_RULES


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Clauses that all hold for any matching text, in lower case; each is a choice of trigram sets.

    Follows the literals and small choices of the pattern from left to right.
    Whatever can vary without bound ends a run of literals; a run becomes a clause
    if all its alternatives have three characters or more.
    """
    clauses: list[list[frozenset[str]]] = []
    runs = {""}

    def close() -> None:
        nonlocal runs
        if min(map(len, runs)) >= 3:
            clauses.append([frozenset(r[i:i + 3] for i in range(len(r) - 2)) for r in sorted(runs)])
        runs = {""}

    def strings(items) -> set[str] | None:
        """All strings that a part can match, or None if they are too many."""
        found = {""}
        for kind, value in items:
            name = str(kind)
            if name == "LITERAL":
                own = {chr(value).lower()}
            elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
                own = {chr(v).lower() for _, v in value}
            elif name == "SUBPATTERN":
                own = strings(value[3])
            elif name == "BRANCH":
                parts = [strings(p) for p in value[1]]
                own = None if None in parts else set().union(*parts)
            elif name == "MAX_REPEAT" and value[1] != patterns.MAXREPEAT and value[1] <= 8:
                once = strings(value[2])
                own = None if once is None or len(once) ** value[1] > MAX_ALTERNATIVES else {
                    "".join(p) for n in range(value[0], value[1] + 1) for p in product(once, repeat=n)}
            else:
                own = None
            if own is None or len(found) * len(own) > MAX_ALTERNATIVES:
                return None
            found = {a + b for a in found for b in own}
        return found

    for item in patterns.parse(pattern):
        own = strings([item])
        if own is not None and "" in own:
            own = None  # an optional part adds nothing that must be there
        if own is None:
            close()
        elif len(runs) * len(own) > MAX_ALTERNATIVES:
            close()
            runs = own
        else:
            runs = {a + b for a in runs for b in own}
    close()
    return clauses


def postings(texts: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Inverted index: one row per trigram and text (``trigram``, ``id``) for the trigrams asked for."""
    by_first: dict[str, list[str]] = {}
    for t in sorted(trigrams):
        by_first.setdefault(t[0], []).append(re.escape(t[1:]))
    ahead = "|".join(f"{re.escape(first)}(?:{'|'.join(rest)})" for first, rest in by_first.items())
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(f"(?=({ahead}))"), F.lit(1)))
    return texts.select("id", F.explode(found).alias("trigram"))


def candidates(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rules whose trigram query each text fulfils: ``id`` and ``rules``, an array of their numbers.

    Postings are intersected by counting, for every text and alternative, the
    trigrams that it has. Rules without mandatory trigrams are not listed.
    """
    terms = [
        (t, rule, clause, choice, len(needed))
        for rule, r in enumerate(rules)
        for clause, choices in enumerate(trigram_query(r.pattern))
        for choice, needed in enumerate(choices)
        for t in sorted(needed)
    ]
    clauses = {rule: len({c for _, r, c, _, _ in terms if r == rule}) for _, rule, _, _, _ in terms}
    if not terms:
        return texts.select("id", F.array().cast("array<int>").alias("rules")).limit(0)
    # A few rows per rule, so this side is small whatever the corpus.
    asked = texts.sparkSession.createDataFrame(
        [(*t, clauses[t[1]]) for t in terms], "trigram string, rule int, clause int, choice int, needed int, clauses int")
    met = postings(texts, sorted({t[0] for t in terms})).join(F.broadcast(asked), "trigram")
    whole = met.groupBy("id", "rule", "clause", "choice", "needed", "clauses").agg(F.countDistinct("trigram").alias("has")).filter("has = needed")
    held = whole.groupBy("id", "rule", "clauses").agg(F.countDistinct("clause").alias("has")).filter("has = clauses")
    return held.groupBy("id").agg(F.collect_set("rule").alias("rules"))


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each value, ``join`` of it and all before it, for an associative ``join``.

    Each step doubles how far every entry reaches back, so that n values take n log n work.
    """
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))

    def widen(done: Column, step: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(done, lambda v, i: F.when(i < back, v).otherwise(join(F.get(done, i - back), v)))

    return F.aggregate(steps, values, widen)


def spans(text: Column, rule: Rule) -> Column:
    """Matches of a rule from left to right, as structs of ``start`` and ``end`` in characters."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    kept = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    between = F.split(text, rule.pattern, -1)
    parts = F.filter(F.arrays_zip(between.alias("before"), matches.alias("match"), kept.alias("kept")), lambda p: p["match"].isNotNull())

    def place(part: Column) -> Column:
        ends = running(F.transform(part, lambda p: F.length(p["before"]) + F.length(p["match"])), lambda a, b: a + b)
        return let(ends, lambda end: F.transform(part, lambda p, i: F.struct(
            (end[i] - F.length(p["match"])).alias("start"), end[i].alias("end"), F.length(p["kept"]).alias("size"))))

    return F.filter(let(parts, place), lambda s: s["size"] >= rule.least)


def _marked(found: Column, number: int, rule: Rule) -> Column:
    return F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.lit(number).alias("rule"), s["end"].alias("end"), F.lit(rule.kind).alias("kind")))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Rows as a struct ``doc`` with ``secrets``: an array of ``start``, ``rule``, ``end`` and ``kind``, in that order.

    ``rule`` is the rule's number. Spans count characters, ends excluded. A
    null text is empty. Rows that repeat a key are searched each; a row with a
    null key is searched by every rule.
    """
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    listed = candidates(texts.filter("id is not null"), rules)
    rows = docs.select(F.struct("*").alias("doc"), F.col(key).alias("id")).join(listed, "id", "left")
    own = F.coalesce(F.col("doc")[text], F.lit(""))
    found = []
    for number, rule in enumerate(rules):
        may = F.array_contains("rules", number) | F.col("id").isNull() if trigram_query(rule.pattern) else own.rlike(rule.pattern)
        found.append(F.when(may, _marked(spans(own, rule), number, rule)).otherwise(F.array().cast("array<struct<start:int,rule:int,end:int,kind:string>>")))
    return rows.select("doc", F.sort_array(F.concat(*found)).alias("secrets"))


def redact(text: Column, secrets: Column, mark: str = "<secret>") -> Column:
    """Text with every span replaced by ``mark``, overlapping spans by one; a null text stays null."""
    def cut(ends: Column, blocks: Column) -> Column:
        def part(start: Column, length: Column) -> Column:
            first, skipped = F.floor(start / BLOCK_CHARS).cast("int"), start % BLOCK_CHARS
            held = F.slice(blocks, first + 1, F.floor((skipped + length) / BLOCK_CHARS).cast("int") + 1)
            return F.substring(F.array_join(held, ""), skipped + 1, length)

        def before(s: Column, i: Column) -> Column:
            at = F.coalesce(F.get(ends, i - 1), F.lit(0))
            return F.when(s["start"] >= at, F.concat(part(at, s["start"] - at), F.lit(mark))).otherwise("")

        last = F.element_at(ends, -1)
        return F.concat(F.array_join(F.transform(secrets, before), ""), part(last, F.length(text) - last))

    ends = running(F.transform(secrets, lambda s: s["end"]), F.greatest)
    # Finding a place in a text takes a walk from its start, so the walks are kept within blocks.
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    return F.when(F.size(secrets) > 0, let(ends, lambda e: let(blocks, lambda b: cut(e, b)))).otherwise(text)
