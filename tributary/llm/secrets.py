"""Secret scan with an inverted index of trigrams.

Most patterns can match only where certain three-letter strings stand.  These
are read off each pattern as a Boolean query; a document whose trigrams do not
satisfy it is never searched.  Patterns without such strings search all texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import table

ANY = ("all", ())


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters.

    Matches are taken leftmost first and do not overlap; short ones are
    dropped afterwards.
    """

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", "AKIA[A-Z0-9]+", 16),
    # The look-behind only saves retries within a run that is too short.
    Rule("hex", "(?<![0-9a-f])[0-9a-f]{32,}", 32),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def _simplified(how: str, parts: list[tuple]) -> tuple:
    if how == "any" and ANY in parts:
        return ANY
    parts = list(dict.fromkeys(p for p in parts if p != ANY))
    return parts[0] if len(parts) == 1 else (how, tuple(parts))


def trigram_query(pattern: str) -> tuple:
    """``pattern`` as ``("has", trigram)``, ``("all", parts)`` and ``("any", parts)``; ``ANY`` demands nothing.

    Trigrams are in lower case, as the index holds them.
    """
    def walk(items) -> tuple:
        found, run = [], ""

        def flush() -> None:
            nonlocal run
            found.extend(("has", run[i:i + 3]) for i in range(len(run) - 2))
            run = ""

        for code, value in items:
            name = str(code)
            if name == "LITERAL" and value < 128:
                run += chr(value).lower()
                continue
            flush()
            if name == "SUBPATTERN":
                found.append(walk(value[-1]))
            elif name == "BRANCH":
                found.append(_simplified("any", [walk(part) for part in value[1]]))
            elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT") and value[0] > 0:
                found.append(walk(value[2]))
        flush()
        return _simplified("all", found)

    return walk(regex_parser.parse(pattern))


def trigrams_of(query: tuple) -> set[str]:
    return {query[1]} if query[0] == "has" else set().union(*map(trigrams_of, query[1]))


def _holds(query: tuple, found: Column) -> Column:
    if query[0] == "has":
        return F.array_contains(found, query[1])
    out = F.lit(query[0] == "all")
    for part in query[1]:
        out = out & _holds(part, found) if query[0] == "all" else out | _holds(part, found)
    return out


def postings(docs: DataFrame, trigrams: set[str]) -> DataFrame:
    """Inverted index: ``trigram`` and ``doc_id`` of each document that holds it, in any letter case."""
    lowered = docs.select("doc_id", F.lower("text").alias("text"))
    present = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in sorted(trigrams))))
    return lowered.select("doc_id", F.explode(present).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, tuple]) -> DataFrame:
    """``doc_id`` and the ``kinds`` whose queries its postings satisfy."""
    joint = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("found"))
    kinds = F.array_compact(F.array(*(F.when(_holds(q, F.col("found")), F.lit(kind)) for kind, q in queries.items())))
    return joint.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(rule: Rule, order: int, text: Column) -> Column:
    """Code-point spans of the rule's matches in ``text``, end exclusive."""
    pattern = F.lit(rule.pattern)
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), hits.alias("hit"),
                          F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        grown = F.when(F.length(piece["part"]) >= rule.min_chars, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), grown.alias("spans"))

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(F.regexp_like(text, pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: ``start``, ``rank``, ``kind`` and ``end`` of each, by start, then rule order.

    A null text holds none.  Rows that share a ``doc_id`` are each searched
    for what any of them may hold; rows without one are searched for all.  A
    column of ``docs`` named ``secrets`` is replaced.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: q for kind, q in queries.items() if q != ANY}
    names = [c for c in docs.columns if c != "secrets"]
    rows = docs.select(F.struct(*names).alias("_row"), "doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    if indexed:
        hits = candidates(postings(docs, set().union(*map(trigrams_of, indexed.values()))), indexed)
        rows = rows.join(hits.hint("shuffle_hash"), "doc_id", "left")
    spans = []
    for order, rule in enumerate(rules):
        found = _spans(rule, order, F.col("_text"))
        if rule.kind in indexed:
            may = F.col("doc_id").isNull() | F.array_contains("kinds", rule.kind)
            found = F.when(may, found).otherwise(F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>"))
        spans.append(found)
    return rows.select("_row.*", F.array_sort(F.concat(*spans)).alias("secrets"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    base = ("assign", "access", "hex")
    found = find_secrets(table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, base),
                        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"].isin(*base))).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
