"""Secret scans: known formats by pattern, others by two character models.

A Markov model of random strings and one of ordinary words give each long word a log-likelihood
ratio; a word that is far likelier as a random string is reported. Everything is made of DataFrame
functions, so texts never leave the JVM."""

from collections import Counter
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.llm.common import documents

#: Known formats: (kind, pattern, group that is measured, its least length). Shorter finds don't count.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN = (("assign", ASSIGN, 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]{32,}", 0, 32))
#: What the models judge: words of the characters that keys and hashes are made of.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
KINDS = ("assign", "access", "hex", "random")
#: Texts that the models are trained on at most, chosen by a hash of their id.
TRAINING_TEXTS = 2000
#: Characters from "+" to "z" have the numbers 1 to 80; 0 stands before the first.
FIRST, STATES = 42, 81
SPANS = "array<struct<start:int,kind:int,end:int>>"


def _none() -> Column:
    return F.array().cast(SPANS)


def find_spans(text: Column, pattern: str, kind: int, counts, group: int = 0) -> Column:
    """Spans (code points, end exclusive) of the matches of ``pattern`` for whose ``group`` the
    function ``counts`` holds. A match starts where the texts between and in the matches before end."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def add(state, piece):
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        found = F.when(piece["match"].isNotNull() & counts(piece["value"]), F.concat(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), _none().alias("found")), add, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(_none())


def train_character_models(docs: DataFrame, limit: int = TRAINING_TEXTS) -> list[float]:
    """Log-likelihood ratio (random string against ordinary word) for each pair of characters.

    The labelled samples come from at most ``limit`` texts: known secrets in them and digests of
    their ids, in hexadecimal and base 64, are random; other words that several texts share are
    ordinary (a word of one text alone may be a secret that no pattern knows)."""
    ids = docs.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", "text").dropna().join(F.broadcast(ids), "doc_id")
    digest = F.sha2(F.col("doc_id").cast("string"), 256)
    secrets = [F.regexp_extract_all("text", F.lit(p), F.lit(g)) for _, p, g, _ in KNOWN]
    rest = F.col("text")
    for _, pattern, _, _ in KNOWN:
        rest = F.regexp_replace(rest, pattern, " ")
    words = texts.select("doc_id", F.explode(F.array(
        F.struct(F.lit(1).alias("random"), F.concat(F.array(digest, F.base64(F.unhex(digest))), *secrets).alias("words")),
        F.struct(F.lit(0).alias("random"), F.regexp_extract_all(rest, F.lit(r"[A-Za-z0-9+/_=-]{8,}"), F.lit(0)).alias("words")))).alias("s")
    ).select("doc_id", "s.random", F.explode("s.words").alias("word")).filter(F.length("word") >= 8)
    words = words.groupBy("random", "word").agg(F.count_distinct("doc_id").alias("texts")).filter("random = 1 or texts > 1")
    pairs = words.select("random", F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substr("word", i, F.lit(2)))).alias("pair"))
    number = [F.ascii(F.substr("pair", F.lit(i), F.lit(1))) - FIRST for i in (1, 2)]
    counts = {(r["random"], r["a"], r["b"]): r["count"] for r in pairs.groupBy("random", number[0].alias("a"), number[1].alias("b")).count().collect()}
    before, after, total = Counter(), Counter(), Counter()
    for (random, a, b), n in counts.items():
        before[random, a] += n
        after[random, b] += n
        total[random] += n

    def log_share(random, a, b):
        """Share of ``b`` after ``a``; where ``a`` is rare, the share of ``b`` anywhere counts more."""
        anywhere = (after[random, b] + 0.5) / (total[random] + 0.5 * STATES)
        return log((counts.get((random, a, b), 0) + 10 * anywhere) / (before[random, a] + 10))

    return [round(log_share(1, a, b) - log_share(0, a, b), 3) if a and b else 0.0 for a in range(STATES) for b in range(STATES)]


def randomness(word: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a word: the sum over its pairs of characters."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")

    def add(state, char):
        now = F.greatest(F.ascii(char) - FIRST, F.lit(0))
        return F.struct(now.alias("last"), (state["sum"] + F.get(table, state["last"] * STATES + now)).alias("sum"))

    return F.aggregate(F.split(word, ""), F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum")), add, lambda state: state["sum"])


def scan_secrets(docs: DataFrame, ratios: list[float], least: float = 15.0) -> DataFrame:
    """``doc_id``, ``known`` and ``random``: the spans of secrets in every text of ``docs``.

    ``known`` has those of known formats, sorted by start and kind; ``random`` has words whose
    log-likelihood ratio is ``least`` or more, where they don't meet a known one. Null texts have
    none."""
    text = F.coalesce(F.col("text"), F.lit(""))
    by_kind = [find_spans(text, p, k, lambda v, n=n: F.length(v) >= n, g) for k, (_, p, g, n) in enumerate(KNOWN)]

    def random(word):  # ordinary words in capitals are judged as they are usually written
        return randomness(F.when(word.rlike("^[A-Z]+$"), F.lower(word)).otherwise(word), ratios) >= least

    likely = find_spans(text, CANDIDATE, len(KNOWN), random)
    found = docs.select("doc_id", F.array_sort(F.concat(*by_kind)).alias("known"), likely.alias("likely"))
    apart = F.filter("likely", lambda x: ~F.exists("known", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])))
    return found.select("doc_id", "known", apart.alias("random"))


def join_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of the known formats, and all spans."""
    docs = documents(spark, data_dir)
    found = scan_secrets(docs, train_character_models(docs))

    def number_of(kind):
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")

    counts = [number_of(k).alias(f"n_{name}") for k, (name, *_) in enumerate(KNOWN)]
    return found.select("doc_id", *counts, F.sha2(join_spans(F.col("known")), 256).alias("base_sha256"),
                        join_spans(F.array_sort(F.concat("known", "random"))).alias("spans"))
