"""Secrets in texts: fixed patterns, and strings that look random to character Markov models."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: kind: (quick test, pattern, group whose length counts, least length)
PATTERNS = {
    "assign": (r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]",
               r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12}", r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32}", r"[0-9a-f]{32,}", 0, 32),
}

#: Strings that the models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ORDINARY = r"[A-Za-z0-9+/_=-]{6,}"

#: Character classes of the models: each small letter, any capital, any digit, any sign.
CLASSES = "abcdefghijklmnopqrstuvwxyzA0-"
#: How often each class occurs in a uniformly random string of letters and digits.
UNIFORM = {**dict.fromkeys(CLASSES[:26], 1 / 62), "A": 25.5 / 62, "0": 10 / 62, "-": 0.5 / 62}

SPAN = "struct<start:int,rank:int,kind:string,end:int>"


def _classes(text: Column) -> Column:
    """The class number of each character, from 0; all other characters are signs."""
    capitals, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    plain = F.translate(text, capitals + digits, "A" * len(capitals) + "0" * len(digits))
    place = lambda c: F.instr(F.lit(CLASSES), c)
    return F.transform(F.split(plain, ""), lambda c: F.when(place(c) > 0, place(c)).otherwise(len(CLASSES)) - 1)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running(numbers: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each number, ``merge`` over it and all before it; 0 must change nothing.

    Each step doubles the stretch that a place covers, so n numbers take n log n operations.
    """
    step = lambda x, far: F.transform(x, lambda value, i: merge(value, F.coalesce(F.get(x, i - far), F.lit(0))))
    return _with(numbers, lambda x: F.aggregate(F.filter(F.lit([1 << k for k in range(31)]), lambda far: far < F.size(x)), x, step))


def _running_sum(numbers: Column) -> Column:
    return _running(numbers, lambda a, b: a + b)


def _hits(text: Column, quick: str, pattern: str, group: int = 0, least: int = 1) -> Column:
    """start, end and string of all matches whose ``group`` has ``least`` characters, in characters of the text.

    The texts between the matches and the matches themselves give the positions.
    """
    found = lambda group: F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.zip_with(F.split(text, pattern, -1), found(0), lambda gap, hit: F.struct(
        (F.length(gap) + F.coalesce(F.length(hit), F.lit(0))).alias("length"), hit.alias("string")))
    placed = _with(parts, lambda p: F.zip_with(p, _running_sum(F.transform(p, lambda x: x["length"])), lambda x, end: F.struct(
        (end - F.length(x["string"])).alias("start"), end.alias("end"), x["string"].alias("string"))))
    if group:
        enough = F.zip_with(placed, found(group), lambda x, value: F.when(F.length(value) >= least, x))
    else:
        enough = F.transform(placed, lambda x: F.when(F.length(x["string"]) >= least, x))
    none = F.array().cast("array<struct<start:int,end:int,string:string>>")
    return F.when(text.rlike(quick), F.filter(enough, lambda x: x.isNotNull())).otherwise(none)


def _spans(hits: Column, kind: str, rank: int) -> Column:
    return F.transform(hits, lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                                                x["end"].alias("end")))


def base_spans(text: Column) -> Column:
    """Spans of the fixed patterns, by start and then in the order of ``PATTERNS``."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_spans(_hits(text, quick, pattern, group, least), kind, rank)
                                   for rank, (kind, (quick, pattern, group, least)) in enumerate(PATTERNS.items())]))


def labelled_samples(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", documents: int = 1000) -> DataFrame:
    """(value, secret): strings the fixed patterns find, and ordinary strings from the rest of the texts.

    Taken from at most ``documents`` documents, chosen by a hash of their ids.
    """
    drawn = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.xxhash64(F.lit("sample"), doc_id).alias("order"))
    # The hashes alone are sorted first, so that only the texts they pick are moved.
    last = drawn.select("order").orderBy("order").limit(documents).agg(F.max("order")).first()[0]
    some = drawn.where(F.col("order") <= F.lit(last)).orderBy("order").limit(documents).repartition(8)
    value = lambda pattern, group=0: F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
    secret = F.concat(*[value(pattern, group) for _, pattern, group, _ in PATTERNS.values()])
    rest = F.col("text")
    for _, pattern, _, _ in PATTERNS.values():
        rest = F.regexp_replace(rest, pattern, " ")
    ordinary = F.regexp_extract_all(rest, F.lit(ORDINARY), F.lit(0))
    both = some.select(F.explode_outer(F.array(F.struct(secret.alias("values"), F.lit(True).alias("secret")),
                                         F.struct(ordinary.alias("values"), F.lit(False).alias("secret")))).alias("s"))
    return both.select(F.explode_outer("s.values").alias("value"), "s.secret").where(
        F.length("value") >= F.when(F.col("secret"), 16).otherwise(6))


def log_ratios(samples: DataFrame, prior: float = 3000.0) -> list[float]:
    """Log-likelihood ratio of each step between two character classes, secret against ordinary.

    ``samples`` has value and secret (true or false); null values and labels are
    ignored. ``prior`` is the weight, in steps, of uniformly random strings in the
    model of secrets, so a few samples, or none, still give a usable model.
    """
    steps = (samples.where("value is not null and secret is not null").select("secret", _classes(F.col("value")).alias("c"))
             .select("secret", F.explode_outer(F.zip_with("c", F.slice("c", 2, F.size("c")), lambda a, b: a * len(CLASSES) + b)).alias("step"))
             .where("step is not null").groupBy("secret", "step").count())
    counts = {(r["secret"], r["step"]): r["count"] for r in steps.collect()}  # at most 2 * 29 * 29 rows

    def chances(secret: bool) -> list[float]:
        out = []
        for i, a in enumerate(CLASSES):
            add = [prior * UNIFORM[a] * UNIFORM[b] if secret else 0.5 for b in CLASSES]
            row = [counts.get((secret, i * len(CLASSES) + j), 0) + x for j, x in enumerate(add)]
            out += [x / sum(row) for x in row]
        return out

    return [math.log(a / b) for a, b in zip(chances(True), chances(False), strict=True)]


def random_spans(text: Column, ratios: list[float], least: float = 12.0) -> Column:
    """Spans of long strings whose summed log-likelihood ratio is ``least`` or more.

    A string of letters needs capital and small ones, any other a letter and a digit:
    one character kind only (a long word, a row of signs) is ordinary.
    """
    text, table = F.coalesce(text, F.lit("")), F.lit(ratios)
    step = lambda a, b: F.get(table, a * len(CLASSES) + b)
    score = lambda c: F.aggregate(F.zip_with(c, F.slice(c, 2, F.size(c)), step), F.lit(0.0),
                                  lambda total, x: total + F.coalesce(x, F.lit(0.0)))
    mixed = lambda s: s.rlike("[A-Za-z]") & s.rlike("[0-9]") | s.rlike("[A-Z]") & s.rlike("[a-z]")
    random = F.filter(_hits(text, CANDIDATE, CANDIDATE), lambda x: mixed(x["string"]) & (score(_classes(x["string"])) >= least))
    return _spans(random, "random", len(PATTERNS))


def _clear_of(spans: Column, others: Column) -> Column:
    """Those ``spans`` that overlap none of the ``others``; the spans do not overlap each other.

    Spans are lined up by their end among the others by their start. A span is
    clear if what comes before it ends by its start.
    """
    line = F.array_sort(F.concat(
        F.transform(spans, lambda s: F.struct(s["end"].alias("at"), F.lit(0).alias("last"), s.alias("span"))),
        F.transform(others, lambda s: F.struct(s["start"].alias("at"), s["end"].alias("last"), F.lit(None).cast(SPAN).alias("span")))))
    clear = _with(line, lambda x: F.zip_with(x, _running(F.transform(x, lambda e: e["last"]), F.greatest), lambda e, reached: F.when(
        reached <= e["span"]["start"], e["span"])))
    return F.filter(clear, lambda s: s.isNotNull())


def scan(docs: DataFrame, samples: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with two more columns: base_spans and spans (with those only the models find).

    Each span has start, end (characters, end exclusive), kind and rank. A string
    that overlaps a pattern's span is not reported again. Null text has no spans.
    Without ``samples`` the models learn from ``labelled_samples`` of the documents.
    """
    ratios = log_ratios(labelled_samples(docs, doc_id, text) if samples is None else samples)
    more = _with(random_spans(F.col(text), ratios), lambda found: F.when(F.size(found) > 0, _clear_of(found, F.col("base_spans")))
                 .otherwise(found))
    return (docs.withColumn("base_spans", base_spans(F.col(text)))
            .withColumn("spans", F.array_sort(F.concat("base_spans", more))))


def redacted(text: Column, spans: Column, mask: str = "[secret]", block: int = 1024) -> Column:
    """The text with every span replaced by ``mask``; overlapping spans share one.

    The text is cut at each start and end of a span and into blocks, within which
    a piece is found without reading the text from its beginning. Pieces
    outside all spans stay.
    """
    cut = lambda at, opens: F.struct(at.alias("at"), F.lit(opens).alias("opens"))
    cuts = F.array_sort(F.concat(
        F.transform(spans, lambda s: cut(s["start"], 1)), F.transform(spans, lambda s: cut(s["end"], -1)),
        F.transform(F.sequence(F.lit(0), F.length(text), F.lit(block)), lambda at: cut(at, 0))))
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block}}}"), F.lit(0))

    def pieces(cuts: Column, blocks: Column) -> Column:
        opened = _running_sum(F.transform(cuts, lambda c: c["opens"]))
        placed = F.zip_with(cuts, opened, lambda c, n: F.struct(c["at"].alias("at"), c["opens"].alias("opens"), n.alias("open")))
        part = lambda c, i: F.substring(F.get(blocks, (c["at"] / block).cast("int")), c["at"] % block + 1,
                                        F.coalesce(F.get(cuts, i + 1)["at"], F.length(text)) - c["at"])
        return F.transform(placed, lambda c, i: F.when(c["open"] == 0, part(c, i)).when(
            (c["open"] == 1) & (c["opens"] == 1), F.lit(mask)))

    done = F.array_join(_with(cuts, lambda c: _with(blocks, lambda b: pieces(c, b))), "")
    return F.when(F.size(spans) > 0, done).otherwise(text)
