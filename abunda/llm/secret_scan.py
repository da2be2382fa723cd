"""Secrets in text: known formats, and random strings told apart by Markov models."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans at one place are listed.
FORMATS = {
    "assign": r"""(?:[pP][aA][sS][sS](?:[wW][oO][rR][dD]|[wW][dD])|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|"""
              r"""[aA][pP][iI]_?[kK][eE][yY])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]++)""",
    "access": r"AKIA([A-Z0-9]{14,}+)",
    "hex": r"([0-9a-f]{16,}+)",
}
MIN_ASSIGNED = 12
#: Tokens long enough to be judged by the models.
TOKEN = r"([A-Za-z0-9+/_-]{20,}+)"
WORD = r"[A-Za-z0-9+/_-]{3,}+"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"


def _empty(kind: str) -> Column:
    return F.expr(f"cast(array() as array<{kind}>)")


def spans_of(text: Column, pattern: str, kind: str) -> Column:
    """All matches of ``pattern`` as (start, rank, end, kind, value), in code points.

    The texts between matches and the matches themselves alternate, so running
    sums of their lengths give the places.
    """
    rank = [*FORMATS, "random"].index(kind)
    gaps, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    pieces = F.arrays_zip(gaps.alias("gap"), matches.alias("match"), values.alias("value"))
    state = F.struct(F.lit(0).alias("at"), _empty("struct<start:int,rank:int,end:int,kind:string,value:string>").alias("spans"))

    def step(s: Column, piece: Column) -> Column:
        start = s["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(s["spans"], F.array(span)).alias("spans"))

    found = F.aggregate(F.filter(pieces, lambda p: p["match"].isNotNull()), state, step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), found).otherwise(
        _empty("struct<start:int,rank:int,end:int,kind:string,value:string>"))


def known_secrets(text: Column) -> Column:
    """Spans of the known formats, by start and then kind."""
    found = [spans_of(text, pattern, kind) for kind, pattern in FORMATS.items()]
    found[0] = F.filter(found[0], lambda s: F.length(s["value"]) >= MIN_ASSIGNED)
    return F.array_sort(F.concat(*found))


def _neighbours(items: Column, join) -> Column:
    """``join`` of every item and the next one; null after the last."""
    return F.zip_with(items, F.slice(items, 2, F.greatest(F.size(items), F.lit(1))), join)


def _transitions(samples: DataFrame) -> DataFrame:
    """Counts of character pairs in ``samples`` (label, token, weight)."""
    pairs = _neighbours(F.split("token", ""), lambda x, y: F.concat(x, y))
    return (samples.select("label", "weight", F.explode(pairs).alias("pair")).filter("pair is not null")
            .groupBy("label", "pair").agg(F.sum("weight").alias("count")))


def labelled_samples(docs: DataFrame, sample_docs: int, sample_chars: int) -> DataFrame:
    """Tokens labelled secret (values of known formats) or ordinary (other words).

    Secrets come from all documents; ordinary words from the first
    ``sample_chars`` characters of up to ``sample_docs`` documents, those whose
    text has the smallest hash in as many slots, with known secrets cut out.
    Only words found more than once count as ordinary, since an unknown secret
    seldom recurs.
    """
    secrets = docs.select(F.explode(known_secrets(F.col("text"))).alias("span"))
    draw = F.xxhash64("text").alias("draw")
    drawn = docs.select(draw).groupBy(F.pmod("draw", F.lit(sample_docs)).alias("slot")).agg(F.min("draw").alias("draw"))
    sample = (docs.select(draw, F.substring("text", 1, sample_chars).alias("text"))
              .join(F.broadcast(drawn.select("draw")), "draw", "left_semi").distinct())
    text = F.col("text")
    for pattern in FORMATS.values():
        text = F.regexp_replace(text, pattern, " ")
    words = F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    recurring = sample.select(words.alias("token")).groupBy("token").agg(F.count("*").alias("weight")).filter("weight > 1")
    return (secrets.select(F.lit("secret").alias("label"), F.col("span.value").alias("token"), F.lit(1).cast("long").alias("weight"))
            .unionAll(recurring.select(F.lit("ordinary").alias("label"), "token", "weight")))


def fit_transition_scores(samples: DataFrame, prior: float = 10.0) -> list[float]:
    """Log-likelihood ratios of each character following another, secret over ordinary.

    Each model mixes a character's followers with the frequencies of all
    characters, which weigh as much as ``prior`` samples, so rare characters
    are judged too.  Without any sample every ratio is 0.  The list has one
    entry per pair of characters of ``ALPHABET``.
    """
    size = len(ALPHABET)
    counts = {label: [[0] * size for _ in ALPHABET] for label in ("secret", "ordinary")}
    for row in _transitions(samples).filter(F.col("pair").rlike(f"^[{ALPHABET}]{{2}}$")).collect():
        counts[row.label][ALPHABET.index(row.pair[0])][ALPHABET.index(row.pair[1])] += row["count"]
    logs = {}
    for label, table in counts.items():
        totals = [sum(column) + 0.5 for column in zip(*table)]
        shares = [n / sum(totals) for n in totals]
        logs[label] = [math.log((n + prior * share) / (sum(line) + prior)) for line in table for n, share in zip(line, shares)]
    return [s - o for s, o in zip(logs["secret"], logs["ordinary"])]


def randomness(token: Column, scores: list[float]) -> Column:
    """Mean log-likelihood ratio per character pair of ``token``."""
    table = F.split(F.lit(",".join(f"{x:.6g}" for x in scores)), ",").cast("array<double>")

    places = F.transform(F.split(token, ""), lambda c: F.position(c, F.lit(ALPHABET)) - 1)
    pairs = _neighbours(places, lambda x, y: F.get(table, x * len(ALPHABET) + y))
    return F.aggregate(pairs, F.lit(0.0), lambda total, score: total + F.coalesce(score, F.lit(0.0))) / (F.length(token) - 1)


def find_secrets(docs: DataFrame, threshold: float = 1.0, sample_docs: int = 2000, sample_chars: int = 4000,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every text of ``docs``.

    The result has one row per row of ``docs``: ``doc_id``, ``known`` (spans of
    known formats) and ``random`` (spans of tokens of 20 or more characters,
    with a letter and a digit, that overlap no known span and whose mean
    log-likelihood ratio exceeds ``threshold``).  Spans are structs of start,
    rank, end, kind and value, in code points with the end exclusive.  A null
    text counts as empty and has no spans; repeated rows give repeated results.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    scores = fit_transition_scores(labelled_samples(texts, sample_docs, sample_chars))

    def is_random(span: Column) -> Column:
        apart = ~F.exists("known", lambda k: (k["start"] < span["end"]) & (k["end"] > span["start"]))
        mixed = span["value"].rlike("[0-9]") & span["value"].rlike("[A-Za-z]")
        return F.when(mixed & apart, randomness(span["value"], scores) > threshold).otherwise(False)

    return (texts.withColumn("known", known_secrets(F.col("text")))
            .withColumn("random", F.filter(spans_of(F.col("text"), TOKEN, "random"), is_random))
            .select("doc_id", "known", "random"))
