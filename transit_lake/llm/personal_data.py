"""Personal data in texts: known forms by pattern, further ones by the words around them.

E-mail addresses, IP addresses, card and phone numbers have a known form. Each one found is a seed:
the words next to it become lexical patterns such as ``call me on *``. Patterns and the identifiers
that they surround make up a graph, which is scored in turns: a pattern is as good as the share of its
identifiers that are known, and an identifier as sure as its patterns together. Identifiers of
an unknown form, such as a number without its country code, are found once good patterns vouch for them.

Texts are read once. Only spans, contexts and hashes of identifiers go on from there.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transit_lake.operators.joins import broadcast_if_bounded
from transit_lake.sources.storage import new_run_dir

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

# Turns of scoring. Each one can only build on identifiers that the turn before found.
TURNS = 3

# A pattern counts with so many known identifiers that differ, making up such a share of all it surrounds.
MIN_SUPPORT, MIN_PATTERN = 3, 0.5

# How sure an identifier of unknown form must be.
MIN_IDENTIFIER = 0.8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
# Shorter runs of digits can't be a card number, whichever digit they start from.
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGITS = {ord(c): None for c in " ().+-"}

# Looser forms that may be identifiers: numbers of six digits or more, and names joined by an "at".
_NUMBER = re.compile(r"(?<!\w)[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){5,}+")
_AT = re.compile(r"@|\(at\)|\[at\]", re.IGNORECASE)
_BEFORE_AT = re.compile(r"[\w.%+-]+ ?\Z")
_AFTER_AT = re.compile(r" ?[\w-]{1,64}(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{1,64})*", re.IGNORECASE)
_WORD = re.compile(r"\w+")

# Characters of context looked at on each side.
CONTEXT = 48

Span = tuple[int, int, int]


def _sound_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))


def _sound_card(text: str) -> bool:
    digits = text.translate(_NO_DIGITS)
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (int(d) * (1 + at % 2) for at, d in enumerate(reversed(digits)))
    return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done = 0
    while (at := text.find("@", done)) >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, EMAIL, domain.end()
        done = domain.end() if domain else at + 1


def known_spans(text: str) -> list[Span]:
    """(start, kind, end) of everything of a known form, by start, then kind."""
    found = list(_emails(text))
    if _DIGIT.search(text):
        found += [(m.start(), IP, m.end()) for m in _IP.finditer(text) if _sound_ip(m.group())]
        found += [(m.start(), CARD, m.end()) for m in _CARD.finditer(text) if _sound_card(m.group())]
        if "+" in text:
            found += [(m.start(), PHONE, m.end()) for m in _PHONE.finditer(text) if 10 <= len(m.group().translate(_NO_DIGITS)) <= 15]
    return sorted(found)


def possible_spans(text: str, known: list[Span]) -> Iterator[tuple[int, int, bool]]:
    """(start, end, named) of what may be an identifier and doesn't touch a known one."""
    ends, reach = [], 0
    for _, _, end in known:
        reach = max(reach, end)
        ends.append(reach)

    def free(start: int, end: int) -> bool:
        after = bisect_left(ends, start + 1)
        return after == len(known) or known[after][0] >= end

    done = 0
    for at in _AT.finditer(text):
        before = _BEFORE_AT.search(text, max(done, at.start() - 65), at.start())
        after = _AFTER_AT.match(text, at.end())
        if before and after and free(before.start(), after.end()):
            yield before.start(), after.end(), True
            done = after.end()
    for number in _NUMBER.finditer(text):
        cut = text[number.end() : number.end() + 1]
        if not (cut.isalnum() or cut == "_") and free(*number.span()):
            yield *number.span(), False


def contexts(text: str, start: int, end: int) -> list[str]:
    """The lexical patterns around a span: two words before it, and one on each side."""
    before = [w.lower() for w in _WORD.findall(text, max(0, start - CONTEXT), start)[-2:]]
    after = [w.lower() for w in _WORD.findall(text, end, end + CONTEXT)[:1]]
    patterns = [" ".join([*before, "*"])] if len(before) == 2 else []
    return patterns + ([" ".join([before[-1], "*", after[0]])] if before and after else [])


def _identity(text: str) -> int:
    """A hash of an identifier, whatever its case, spaces and marks."""
    plain = "".join(c for c in text.lower() if c.isalnum() or c == "@")
    return int.from_bytes(hashlib.blake2b(plain.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


_SPAN = "struct<start: long, kind: int, end: long>"
_POSSIBLE = "struct<start: long, kind: int, end: long, named: boolean, identity: long, patterns: array<string>>"
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
_POSSIBLE_TYPE = pa.struct([*_SPAN_TYPE, ("named", pa.bool_()), ("identity", pa.int64()), ("patterns", pa.list_(pa.string()))])


def read_spans(documents: DataFrame, key: str, text: str) -> DataFrame:
    """(doc_id, known, seen) of every text: its known spans, and these and possible ones with their contexts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, seen = [], []
            for value in batch.column(1):
                body = value.as_py() or ""
                own = known_spans(body)
                known.append([{"start": a, "kind": kind, "end": b} for a, kind, b in own])
                spans = [(a, kind, b, kind == EMAIL) for a, kind, b in own] + [(a, None, b, named) for a, b, named in possible_spans(body, own)]
                seen.append([
                    {"start": a, "kind": kind, "end": b, "named": named, "identity": _identity(body[a:b]), "patterns": contexts(body, a, b)}
                    for a, kind, b, named in spans
                ])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(known, pa.list_(_SPAN_TYPE)), pa.array(seen, pa.list_(_POSSIBLE_TYPE))], ["doc_id", "known", "seen"]
            )

    return documents.select(F.col(key).cast("long").alias("doc_id"), text).mapInArrow(read, f"doc_id long, known array<{_SPAN}>, seen array<{_POSSIBLE}>")


def pattern_scores(graph: DataFrame, found: DataFrame) -> DataFrame:
    """(pattern, named, kind, score) of the patterns that can be trusted.

    ``graph`` has a row for each pattern and identifier, with the identifier's kind if its form is
    known; ``found`` (identity, found_kind, sure) holds those found so far. The score is the share
    of the pattern's identifiers that belong to the kind.
    """
    known = graph.join(broadcast_if_bounded(found), "identity", "left").select(
        "pattern", "named", F.coalesce("kind", "found_kind").alias("kind"), F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.coalesce("sure", F.lit(0.0))).alias("sure")
    )
    kinds = known.groupBy("pattern", "named", "kind").agg(F.sum("sure").alias("sure"), F.count("*").alias("n"))
    best = F.max(F.when(F.col("kind").isNotNull(), F.struct("sure", (-F.col("kind")).alias("kind"), "n")))
    return (
        kinds.groupBy("pattern", "named").agg(best.alias("best"), F.sum("n").alias("n"))
        .select("pattern", "named", (-F.col("best.kind")).alias("pattern_kind"), (F.col("best.sure") / F.col("n")).alias("score"), F.col("best.n").alias("support"))
        .where((F.col("support") >= MIN_SUPPORT) & (F.col("score") >= MIN_PATTERN))
        .drop("support")
    )


def find_identifiers(graph: DataFrame) -> DataFrame:
    """(identity, found_kind, sure) of the identifiers of unknown form that good patterns vouch for."""
    found = graph.sparkSession.createDataFrame([], "identity long, found_kind int, sure double")
    unknown = graph.where("kind IS NULL").drop("kind")
    for _ in range(TURNS):
        patterns = pattern_scores(graph, found).checkpoint()
        doubt = F.exp(F.sum(F.log(1 - F.least("score", F.lit(0.99)))))
        found = (
            unknown.join(broadcast_if_bounded(patterns), ["pattern", "named"])
            .groupBy("identity", "pattern_kind").agg((1 - doubt).alias("sure"))
            .groupBy("identity").agg(F.max(F.struct("sure", (-F.col("pattern_kind")).alias("kind"))).alias("best"))
            .select("identity", (-F.col("best.kind")).alias("found_kind"), "best.sure")
            .where(F.col("sure") >= MIN_IDENTIFIER)
            .checkpoint()
        )
        if found.isEmpty():
            break
    return found


def as_text(spans: str | Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, known, spans) of every document: the spans of a known form, and all with those found by context.

    A span is (start, kind, end) in characters, ``kind`` being a place in ``KINDS``, and spans are
    ordered that way. A null or empty text has none. Repeated documents keep a row each, a null id
    stays, and other columns are ignored. Identifiers of one form count once per pattern, however
    often they occur.
    """
    spark, path = documents.sparkSession, f"{new_run_dir(documents.sparkSession, 'personal-data')}/spans"
    read_spans(documents, key, text).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    read = spark.read.parquet(path)
    seen = read.select("row", F.explode("seen").alias("span")).select("row", "span.*")
    graph = seen.select("identity", "named", "kind", F.explode("patterns").alias("pattern")).groupBy("pattern", "named", "identity").agg(F.min("kind").alias("kind")).checkpoint()
    added = (
        seen.where("kind IS NULL")
        .join(broadcast_if_bounded(find_identifiers(graph)), "identity")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", F.col("found_kind").alias("kind"), "end")).alias("added"))
    )
    none = F.array().cast(f"array<{_SPAN}>")
    return read.select("row", "doc_id", "known").join(added, "row", "left").select("doc_id", "known", F.array_sort(F.concat("known", F.coalesce("added", none))).alias("spans"))
