"""Secrets in texts, found by a trigram index before any pattern runs.

A pattern can only match a text that holds certain trigrams. They are derived from the pattern: its
fixed parts are spelled out, a part with choices as one string for each, and every string gives the
trigrams that it can't do without. The index posts each document under those of the trigrams that
its text holds; intersecting the postings leaves, for each pattern, the few documents worth
reading. A pattern without such trigrams is run over every text.

All of it is done by built-in functions. Spans count code points, their end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as kinds
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,order:int,end:int,kind:string>>"
#: A part of a pattern with more choices than this counts as having no fixed text.
MAX_CHOICES = 64


#: Matches whose places are worked out together, since each place added to an array copies it.
TOGETHER = 256


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret; ``checked_group`` must have ``least`` characters for a match to count.

    ``runs_on`` tells from the text after a match how many characters of it belong to the secret.
    """

    kind: str
    pattern: str
    checked_group: int = 0
    least: int = 1
    runs_on: Callable[[Column], Column] | None = None


BASE_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        checked_group=2,
        least=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
KEY_BEGIN = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
#: Up to the END line, if that is the next thing in dashes.
KEY_TO_END = r"^(?>[\s\S]*?-{5})-?END [A-Z ]{0,20}PRIVATE KEY-----"
#: Line breaks may be written as ``\\n``.
AFTER_BREAK = r"(?<=\n)|(?<=\\[nr])"
KEY_LINE = r"^\s*(?:[A-Za-z0-9+/]{16,}={0,2}|(?:Proc-Type|DEK-Info):[^\n]*)?\s*(?:\\[nr])?\s*$"
LAST_KEY_LINE = r"^\s*(?:[A-Za-z0-9+/]{16,}={0,2}|[A-Za-z0-9+/]{1,15}={0,2}(?=\s*$|[\\\"']))"
BREAKS_AT_END = r"(?:\s|\\[nr])*+$"


def key_length(after: Column) -> Column:
    """How many characters after its BEGIN line belong to a private key, however long it is.

    All up to the END line, or the lines of base64 where there is none.
    """
    lines = F.split(after, AFTER_BREAK, -1)
    # The number of the first line that is no whole line of a key.
    stop = F.array_position(F.transform(lines, lambda line: line.rlike(KEY_LINE)), F.lit(False)).cast("int")
    whole = F.when(stop == 0, after).otherwise(F.array_join(F.slice(lines, 1, F.greatest(stop - 1, F.lit(0))), ""))
    # A short line only ends a key that has begun.
    last = F.when((stop > 1) & whole.rlike("[A-Za-z0-9+/]{16}"), F.regexp_extract(F.get(lines, stop - 1), LAST_KEY_LINE, 0)).otherwise("")
    without_end = F.when(last != "", F.length(whole) + F.length(last)).otherwise(F.length(F.regexp_replace(whole, BREAKS_AT_END, "")))
    to_end = F.length(F.regexp_extract(after, KEY_TO_END, 0))
    return F.when(to_end > 0, to_end).otherwise(without_end)


MORE_RULES = (
    SecretRule("private_key", KEY_BEGIN, runs_on=key_length),
    SecretRule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
ALL_RULES = BASE_RULES + MORE_RULES


def _choices(parsed: object) -> list[set[str] | None]:
    """The strings each part of a parsed pattern may be, None where they can't be listed."""
    parts: list[set[str] | None] = []
    for kind, value in parsed:
        if kind is kinds.LITERAL:
            parts.append({chr(value).lower()})
        elif kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
            parts.append({chr(v).lower() for _, v in value})
        elif kind is kinds.SUBPATTERN:
            parts += _choices(value[-1])
        elif kind is kinds.BRANCH:
            options = [_joined(_choices(option)) for option in value[1]]
            whole = all(len(option) == 1 and option[0] is not None for option in options)
            parts.append(set().union(*(option[0] for option in options)) if whole else None)
        elif kind is kinds.MAX_REPEAT and value[:2] == (0, 1):
            inner = _joined(_choices(value[2]))
            parts.append(inner[0] | {""} if len(inner) == 1 and inner[0] is not None else None)
        elif kind is kinds.MAX_REPEAT and value[0] == value[1] and value[0] <= 8:
            parts += _choices(value[2]) * value[0]
        else:
            parts.append(None)
    return parts


def _joined(parts: list[set[str] | None]) -> list[set[str] | None]:
    """Neighbouring parts as one, as long as their choices stay few."""
    joined: list[set[str] | None] = []
    for part in parts:
        last = joined[-1] if joined else None
        if part is not None and last is not None and len(part) * len(last) <= MAX_CHOICES:
            joined[-1] = {a + b for a, b in product(last, part)}
        else:
            joined.append(part)
    return joined or [{""}]


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Lower-case trigrams that a text must hold for ``pattern`` to match.

    All clauses must hold; a clause holds if all trigrams of one of its choices are there. Without
    any clause the pattern has no mandatory trigram.
    """
    clauses = []
    for part in _joined(_choices(parser.parse(pattern))):
        choices = {frozenset(text[at : at + 3] for at in range(len(text) - 2)) for text in part or {""}}
        if frozenset() not in choices:
            clauses.append(sorted((c for c in choices if not any(other < c for other in choices)), key=sorted))
    return clauses


def candidate_rules(texts: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """For each ``key`` of ``texts``, the kinds whose mandatory trigrams its text holds."""
    terms, clause_counts = [], []
    for rule in rules:
        clauses = trigram_query(rule.pattern)
        clause_counts.append((rule.kind, len(clauses)))
        for number, choices in enumerate(clauses):
            for choice, trigrams in enumerate(choices):
                terms += [(trigram, rule.kind, number, choice, len(trigrams)) for trigram in sorted(trigrams)]
    spark = texts.sparkSession
    query = spark.createDataFrame(terms, "trigram string, kind string, clause int, choice int, needed int")
    clauses = spark.createDataFrame(clause_counts, "kind string, clauses int")
    trigrams = F.array(*map(F.lit, sorted({term[0] for term in terms})))
    lowered = texts.select("key", F.lower("text").alias("lowered"))
    held = F.filter(trigrams, lambda trigram: F.col("lowered").contains(trigram))
    postings = lowered.select("key", F.explode(held).alias("trigram")).distinct()
    # Both tables of the query follow from the rules alone.
    choices = postings.join(F.broadcast(query), "trigram").groupBy("key", "kind", "clause", "choice", "needed").count()
    met = choices.filter(F.col("count") == F.col("needed")).groupBy("key", "kind").agg(F.count_distinct("clause").alias("met"))
    passed = met.join(F.broadcast(clauses), "kind").filter(F.col("met") == F.col("clauses"))
    return passed.groupBy("key").agg(F.collect_set("kind").alias("candidates"))


def in_turn(items: Column, first: Column, made: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Arrays made of ``items`` one after the other, joined to one array of type ``made``.

    ``step`` takes the state, which starts as ``first``, and an item, and gives the next state and an array.
    """

    def add(done: Column, item: Column) -> Column:
        state, more = step(done["state"], item)
        return F.struct(state.alias("state"), F.concat(done["made"], more).alias("made"))

    def add_some(done: Column, at: Column) -> Column:
        start = F.struct(done["state"].alias("state"), F.array().cast(made).alias("made"))
        return F.aggregate(
            F.slice(items, at, TOGETHER),
            start,
            add,
            lambda some: F.struct(some["state"].alias("state"), F.concat(done["made"], F.array(some["made"])).alias("made")),
        )

    start = F.struct(first.alias("state"), F.array().cast(f"array<{made}>").alias("made"))
    turns = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(TOGETHER))).otherwise(F.array().cast("array<int>"))
    return F.aggregate(turns, start, add_some, lambda done: F.flatten(done["made"]))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, not for each item that ``use`` goes through."""
    return F.transform(F.array(value), use)[0]


def rule_spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Start, place of the kind in the list, end and kind of each match of a rule, in text order."""
    pattern = F.lit(rule.pattern)
    # A text split at the matches gives what lies between them.
    between = F.split(text, rule.pattern, -1)
    lengths = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    checked = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.checked_group)), F.length)
    more = F.transform(F.slice(between, 2, F.size(between)), rule.runs_on or (lambda _: F.lit(0)))
    before = F.transform(F.slice(between, 1, F.size(between) - 1), F.length)
    steps = F.arrays_zip(before.alias("before"), lengths.alias("length"), checked.alias("checked"), more.alias("more"))

    def step(at: Column, match: Column) -> tuple[Column, Column]:
        start = at + match["before"]
        end = start + match["length"]
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), (end + match["more"]).alias("end"), F.lit(rule.kind).alias("kind"))
        return end, F.when(match["checked"] >= rule.least, F.array(span)).otherwise(F.array().cast(SPANS))

    return once(steps, lambda steps: in_turn(steps, F.lit(0), SPANS, step))


def find_secrets(documents: DataFrame, rules: tuple[SecretRule, ...] = ALL_RULES) -> DataFrame:
    """``doc_id``, ``text`` and ``secrets`` of every row: spans by start, then by order of the rules.

    Reads only ``doc_id`` and ``text``, and returns the whole row as ``row``. A missing text holds
    no secret. Rows that share an id, or lack one, share their candidate kinds, but each text is
    matched on its own.
    """
    texts = documents.select(
        F.struct("*").alias("row"), "doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("key")
    )
    indexed = tuple(rule for rule in rules if trigram_query(rule.pattern))
    joined = texts.join(candidate_rules(texts, indexed), "key", "left") if indexed else texts
    none = F.array().cast(SPANS)
    found = []
    for order, rule in enumerate(rules):
        worth = F.array_contains("candidates", rule.kind) if rule in indexed else F.col("text").rlike(rule.pattern)
        found.append(F.when(worth, rule_spans(F.col("text"), rule, order)).otherwise(none))
    spans = reduce(lambda a, b: F.concat(a, b), found)
    return joined.select("row", "doc_id", "text", F.array_sort(spans).alias("secrets"))


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def spans_digest(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The same rows with ``mask`` in place of every secret in ``text``; overlapping spans are one."""
    found = find_secrets(documents)

    def masked_text(letters: Column) -> Column:
        def step(at: Column, span: Column) -> tuple[Column, Column]:
            before = F.array_join(F.slice(letters, at + 1, F.greatest(span["start"] - at, F.lit(0))), "")
            parts = F.when(span["start"] >= at, F.array(before, F.lit(mask))).otherwise(F.array().cast("array<string>"))
            return F.greatest(at, span["end"]), parts

        end = F.array_max(F.transform("secrets", lambda span: span["end"]))
        rest = F.array_join(F.slice(letters, end + 1, F.size(letters)), "")
        return F.concat(F.array_join(in_turn(F.col("secrets"), F.lit(0), "array<string>", step), ""), rest)

    # Characters are looked up by place, which in a string means reading it from the start.
    masked = F.when(F.size("secrets") > 0, once(F.split("text", ""), masked_text)).otherwise(F.col("text"))
    return found.select(masked.alias("masked"), "row").select(
        *((F.col("masked") if name == "text" else F.col("row")[name]).alias(name) for name in documents.columns)
    )
