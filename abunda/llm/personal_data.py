"""Personal data in text: fixed formats, and identifiers that occur in the same contexts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abunda.session import store

#: Kinds in the order in which spans are listed; the last holds what contexts reveal.
KINDS = ["email", "ip", "card", "phone", "context"]
EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]")
EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A run of digits, with three more after dots if they follow.
ADDRESS = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What contexts can reveal: a token with a digit or @ inside, of six or more characters.
IDENTIFIER = re.compile(r"(?<!\S)(?=[^\s]{0,40}[0-9@])[^\s.,;:!?\"'()\[\]<>{}][^\s]{4,62}[^\s.,;:!?\"'()\[\]<>{}](?=[.,;:!?\"'()\[\]<>{}]*(?:\s|$))")
HAS_DIGIT = re.compile(r"[0-9@]")
BEFORE = re.compile(r"(\S+)\s+(\S+)\s*$")


def emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and EMAIL_NAME.match(text, start - 1):
            start -= 1
        host = EMAIL_HOST.match(text, at) if start < at else None
        if host:
            done = host.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def addresses(text: str) -> Iterator[tuple[int, int]]:
    for m in ADDRESS.finditer(text):
        if m[1] and all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in m[0].split(".")):
            yield m.span()


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def cards(text: str) -> Iterator[tuple[int, int]]:
    for m in CARD.finditer(text):
        if len(m[0]) >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                yield m.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            yield m.span()


def fixed_formats(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed formats, by kind and start."""
    return [(kind, *span) for kind, find in zip(KINDS, (emails, addresses, cards, phones)) for span in find(text)]


def _mentions(text: str, known: list[tuple[str, int, int]]) -> Iterator[dict]:
    """Possible identifiers with the lexical patterns round them."""
    places = {(start, end) for _, start, end in known}
    spans = sorted(places | {m.span() for m in IDENTIFIER.finditer(text)
                             if not any(m.start() < end and start < m.end() for _, start, end in known)})
    for start, end in spans:
        before = BEFORE.search(text, max(0, start - 80), start)
        if before:
            words = [re.sub("[0-9]", "0", w.lower()) for w in before.groups()]
            after = text[end:end + 1].strip()
            yield {"start": start, "end": end, "instance": text[start:end][:64], "is_seed": (start, end) in places,
                   "patterns": [f"{words[1]} _{after}", f"{words[0]} {words[1]} _"]}


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        known, mentions = [], []
        for text in batch["text"]:
            spans = fixed_formats(text) if HAS_DIGIT.search(text) else []
            known.append([{"kind": k, "start": s, "end": e} for k, s, e in spans])
            mentions.append(list(_mentions(text, spans)) if HAS_DIGIT.search(text) else [])
        yield batch.drop(columns="text").assign(known=known, mentions=mentions)


def trusted_patterns(mentions: DataFrame, rounds: int, min_seeds: int, min_score: float) -> DataFrame:
    """Patterns whose instances are personal data with high confidence.

    A pattern scores the mean score of its distinct instances.  Known personal
    data score 1; other instances take the score of their best pattern that
    known instances support.  Scores spread over the graph for some rounds.
    """
    edges = store(mentions.select(F.explode("patterns").alias("pattern"), "instance", "is_seed")
                  .groupBy("pattern", "instance").agg(F.max("is_seed").alias("is_seed")), "pattern-graph")
    supported = (edges.filter("is_seed").groupBy("pattern").agg(F.count("*").alias("seeds"))
                 .filter(F.col("seeds") >= min_seeds).select("pattern"))
    edges = store(edges.join(supported, "pattern", "left_semi"), "pattern-graph")
    scored = edges.withColumn("score", F.col("is_seed").cast("double"))
    for i in range(rounds):
        patterns = store(scored.groupBy("pattern").agg(F.avg("score").alias("trust")), "pattern-scores")
        if i < rounds - 1:
            instances = (edges.join(patterns, "pattern").groupBy("instance")
                         .agg(F.max(F.when(F.col("is_seed"), 1.0).otherwise(F.col("trust"))).alias("score")))
            scored = edges.join(instances, "instance")
    return patterns.filter(F.col("trust") >= min_score).select("pattern")


def find_personal_data(docs: DataFrame, rounds: int = 3, min_seeds: int = 5, min_score: float = 0.8,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every text of ``docs``.

    Matches of fixed formats (email, ip, card, phone) are the seeds.  The words
    before them induce patterns; patterns that ``min_seeds`` distinct seeds
    support are scored on the graph of patterns and instances, and those that
    reach ``min_score`` reveal further identifiers, of kind ``context``.

    The result has one row per row of ``docs``: ``doc_id``, ``known`` and
    ``revealed``, arrays of (kind, start, end) by kind and start, in code
    points with the end exclusive.  A null text counts as empty and has no
    spans; repeated rows give repeated results.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    scanned = store(texts.mapInPandas(
        _scan, f"row long, doc_id {kind}, known array<struct<kind:string,start:int,end:int>>, mentions array<struct<"
               "start:int,end:int,instance:string,is_seed:boolean,patterns:array<string>>>"), "personal-data")
    mentions = scanned.select("row", F.inline("mentions"))
    trusted = store(trusted_patterns(mentions, rounds, min_seeds, min_score), "trusted-patterns")
    revealed = (mentions.filter("not is_seed").select("row", "start", "end", F.explode("patterns").alias("pattern"))
                .join(trusted, "pattern", "left_semi").groupBy("row")
                .agg(F.array_sort(F.collect_set(F.struct(F.lit(KINDS[-1]).alias("kind"), "start", "end"))).alias("revealed")))
    return scanned.select("row", "doc_id", "known").join(revealed, "row", "left").select(
        "doc_id", "known", F.coalesce("revealed", F.expr("cast(array() as array<struct<kind:string,start:int,end:int>>)"))
        .alias("revealed"))
