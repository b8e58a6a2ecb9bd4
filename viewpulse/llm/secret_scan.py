"""Finding credentials in texts: fixed patterns, and character Markov models for the rest.

Three patterns find the usual forms: a value assigned to a word such as
``password`` (``assign``), access key ids (``access``) and long hexadecimal
strings (``hex``).  For other strings of ``LEAST_CHARACTERS`` and more, two
models of which character follows which, one of random strings and one of
ordinary identifiers, are compared: the string is a secret (``markov``) when its
log likelihood ratio exceeds ``LEAST_RATIO``.

Both models are counted over labelled samples.  For a corpus without labels the
values that the patterns find are samples of secrets, and the long words of
texts without any such find are samples of identifiers.

Positions are code points, end exclusive.  Null and empty texts have no spans.
Every row is scanned on its own, so repeated rows have the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.common import documents

#: Kind, pattern, group that holds the value, and least characters of that group, in the order of the report.
PATTERNS = (
    ("assign", r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    ("access", r"(AKIA[A-Z0-9]{16,})", 1, 20),
    ("hex", r"([0-9a-f]{24,})", 1, 24),
)
LEAST_CHARACTERS = 20
LEAST_RATIO = math.log(1e6)
_STRING = rf"([A-Za-z0-9+/_=-]{{{LEAST_CHARACTERS},}})"
_IDENTIFIER = r"[A-Za-z0-9+/_=-]{12,}"
_CODES = 128
#: How many pairs the frequencies of single characters weigh as much as.
_PRIOR_PAIRS = 8
_STRETCH = 256
_SPANS = "array<struct<start:int,rank:int,end:int,value:string>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each of the integers ``values``, those up to there merged into one.

    Appending to an array copies it, so this works on short stretches of the
    values first and then carries over what each of them has come to.
    """
    def gathered(stretch: Column) -> Column:
        start = F.struct(F.lit(0).alias("last"), F.expr("cast(array() as array<int>)").alias("all"))
        return F.aggregate(stretch, start, lambda acc, v: _with(merge(acc["last"], v), lambda m: F.struct(m.alias("last"), F.concat(acc["all"], F.array(m)).alias("all"))))

    def stretches(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_STRETCH))
        return F.transform(starts, lambda i: gathered(F.slice(values, i, F.lit(_STRETCH))))

    def carried(stretches: Column) -> Column:
        return _with(gathered(F.transform(stretches, lambda s: s["last"]))["all"], lambda before: F.flatten(F.transform(
            stretches, lambda s, i: F.when(i == 0, s["all"]).otherwise(F.transform(s["all"], lambda v: merge(F.get(before, i - 1), v))))))

    return _with(_with(values, stretches), carried)


def _pattern_spans(text: Column, pattern: str, group: int, least: int, rank: int) -> Column:
    """Spans of the leftmost matches that do not overlap; short values are dropped after matching.

    The text between matches gives their positions.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))

    def place(matches: Column) -> Column:
        values = matches if group == 1 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))

        def spans(parts: Column) -> Column:
            lengths = F.transform(parts, lambda p: F.char_length(p["gap"]) + F.coalesce(F.char_length(p["match"]), F.lit(0)))

            def span(part: Column, end: Column) -> Column:
                return F.struct((end - F.char_length(part["match"])).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), part["value"].alias("value"))

            placed = _with(_running(lengths, lambda a, b: a + b), lambda ends: F.transform(parts, lambda p, i: span(p, F.get(ends, i))))
            return F.filter(placed, lambda s: F.char_length(s["value"]) >= least)

        return F.when(F.size(matches) > 0, _with(parts, spans))

    return F.coalesce(F.transform(F.array(matches), place)[0], F.array().cast(_SPANS))


def pattern_spans(text: Column) -> Column:
    """All finds of the fixed patterns, by start and kind."""
    return F.sort_array(F.concat(*(_pattern_spans(text, pattern, group, least, rank) for rank, (_, pattern, group, least) in enumerate(PATTERNS))))


def _pairs(word: Column) -> Column:
    """A number for each pair of neighbouring characters."""
    def code(i: Column) -> Column:
        return F.ascii(F.substring(word, i, F.lit(1)))

    return F.transform(F.sequence(F.lit(1), F.char_length(word) - 1), lambda i: code(i) * _CODES + code(i + 1))


def log_ratios(samples: DataFrame) -> list[float]:
    """For each pair of ASCII characters, how much likelier it is in secrets, as a logarithm.

    ``samples`` has ``word`` (ASCII only) and ``secret``.  Pairs that were seldom
    seen are judged by how frequent their second character is, so that a few
    samples are enough; without any, all characters are equally likely.
    """
    pairs = samples.where(F.char_length("word") > 1).select("secret", F.explode(_pairs(F.col("word"))).alias("pair"))
    counts = [[0] * _CODES**2, [0] * _CODES**2]
    for r in pairs.groupBy("secret", "pair").agg(F.count("*").alias("n")).collect():  # at most two rows a pair
        counts[r["secret"]][r["pair"]] = r["n"]
    ordinary, secret = map(_log_likelihoods, counts)
    return [s - o for s, o in zip(secret, ordinary, strict=True)]


def _log_likelihoods(counts: list[int]) -> list[float]:
    """For each pair, the logarithm of how likely its second character is to follow the first."""
    total = sum(counts) + _CODES
    alone = [(sum(counts[second::_CODES]) + 1) / total for second in range(_CODES)]
    logs = []
    for first in range(0, _CODES**2, _CODES):
        followed = counts[first:first + _CODES]
        seen = sum(followed) + _PRIOR_PAIRS
        logs += [math.log((n + _PRIOR_PAIRS * share) / seen) for n, share in zip(followed, alone, strict=True)]
    return logs


def corpus_samples(docs: DataFrame) -> DataFrame:
    """Samples of secrets and identifiers from the texts themselves."""
    kinds = docs.where("text is not null").select("text", pattern_spans(F.col("text")).alias("spans"))
    secrets = F.transform("spans", lambda s: F.struct(s["value"].alias("word"), F.lit(1).alias("secret")))
    ordinary = F.transform(F.regexp_extract_all("text", F.lit(_IDENTIFIER), F.lit(0)), lambda w: F.struct(w.alias("word"), F.lit(0).alias("secret")))
    return kinds.select(F.explode(F.when(F.size("spans") > 0, secrets).otherwise(ordinary)).alias("s")).select("s.*")


def scan_for_secrets(docs: DataFrame, ratios: list[float], least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``doc_id, known, found`` for each row of ``docs (doc_id, text)``.

    ``known`` are spans of the patterns; ``found`` are further strings that look
    random and touch none of them.
    """
    # One constant for the whole query rather than thousands of expressions.
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))
    rank = len(PATTERNS)

    def random(value: Column) -> Column:
        return F.aggregate(_pairs(value), F.lit(0.0), lambda total, pair: total + F.get(table, pair)) >= least_ratio

    def untouched(spans: Column) -> Column:
        """The strings among sorted ``spans`` that no find of the patterns touches."""
        ends = _running(F.transform(spans, lambda s: F.when(s["rank"] < rank, s["end"]).otherwise(0)), lambda a, b: F.greatest(a, b))

        def alone(s: Column, i: Column, ends: Column) -> Column:
            after = F.get(spans, i + 1)  # of two strings the later one starts behind the earlier
            return (s["rank"] == rank) & (F.get(ends, i) <= s["start"]) & ~F.coalesce((after["rank"] < rank) & (after["start"] < s["end"]), F.lit(False))

        return _with(ends, lambda ends: F.filter(spans, lambda s, i: alone(s, i, ends) & random(s["value"])))

    spans = docs.select(F.col("doc_id"), pattern_spans(text).alias("known"), _pattern_spans(text, _STRING, 1, LEAST_CHARACTERS, rank).alias("strings"))
    return spans.select("doc_id", "known", F.when(F.size("strings") > 0, _with(F.sort_array(F.concat("known", "strings")), untouched)).otherwise(F.array().cast(_SPANS)).alias("found"))


def described(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = F.array(*(F.lit(kind) for kind, *_ in PATTERNS), F.lit("markov"))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def corpus_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document: how many of each known form, and where all of them stand."""
    docs = documents(spark, tables_dir)
    found = scan_for_secrets(docs, log_ratios(corpus_samples(docs)))

    def number(kind: int) -> Column:
        return F.size(F.filter("known", lambda s: s["rank"] == kind)).cast("long")

    return found.select(
        "doc_id", *(number(i).alias(f"n_{kind}") for i, (kind, *_) in enumerate(PATTERNS)),
        F.sha2(described(F.col("known")), 256).alias("base_sha256"),
        described(F.sort_array(F.concat("known", "found"))).alias("spans"))
