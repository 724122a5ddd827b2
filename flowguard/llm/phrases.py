"""Phrases whose words keep company: n-grams found by Rabin-Karp fingerprints.

Texts are read as bytes. Prefix sums of a polynomial give the fingerprint of every word, and prefix
sums over these the fingerprint of every n-gram, all in numpy. Tasks count equal fingerprints and
send one row for each, with a pointer to one occurrence; Spark adds the counts up. Only phrases that
are frequent are then read from the texts. A second, independent fingerprint travels along: where it
shows that different phrases share a fingerprint, their occurrences are counted again by their text."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowguard.llm.common import documents, write_scratch
from flowguard.session import ship_package

#: Characters that end a piece of text, and those that separate words within it.
BREAKS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
#: Bytes of text that are hashed at a time, and rows of counts that a task gathers before it sends them.
CHUNK, GATHERED = 1 << 20, 1 << 20
#: Bits of the table that tells which shorter phrases are frequent. Its size is fixed (16 MB): with very
#: many frequent phrases it lets more rare ones through, which costs rows, not results.
FILTER_BITS, FILTER_PARTS = 1 << 27, 1 << 10
COUNTS = "print long, proof long, copies long, address long, place long"
#: Documents that may be named in a broadcast (8 bytes each); beyond that, they are found by a shuffle.
NAMED = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KIND = np.zeros(256, np.uint8)
_KIND[list(BLANKS)], _KIND[list(BREAKS)] = 1, 2


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** 0`` to ``base ** (n - 1)`` modulo 2 ** 64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Polynomial:
    """Fingerprints of runs of values: sums of value times power of an odd base, modulo 2 ** 64.

    The sum over a run is a difference of two prefix sums; multiplied by the inverse power at its
    start, it no longer depends on the place."""

    def __init__(self, seed: int):
        random = np.random.default_rng(seed)
        self.values = random.integers(1, 2**63, 256, np.uint64)
        self.base = int(random.integers(2**62, 2**63, dtype=np.uint64)) | 1
        self.up = self.down = np.zeros(0, np.uint64)

    def runs(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Mixed fingerprints of ``values[start:end]`` for each pair."""
        if len(self.up) <= len(values):
            n = max(len(values) + 1, CHUNK)
            self.up, self.down = _powers(self.base, n), _powers(pow(self.base, -1, 2**64), n)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[:len(values)], out=sums[1:])
        found = (sums[ends] - sums[starts]) * self.down[starts]
        return mixed(found + (ends - starts).astype(np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all others; different inputs stay different."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Words:
    """The words of a piece of the text buffer: place, part and two fingerprints each."""

    def __init__(self, text: np.ndarray, bits: int, hashes: tuple[Polynomial, Polynomial]):
        text = _LOWER[text]
        kind = _KIND[text]
        inside = np.concatenate([[False], kind == 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.part = np.cumsum(kind == 2)[self.starts]
        self.bits, self.hashes = bits, hashes
        self.prints = [h.runs(h.values[text], self.starts, self.ends) for h in hashes]

    def grams(self, size: int, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First words of all n-grams within a part, their fingerprints and their proofs. ``langs``
        has a number for each word's language, so that languages don't share fingerprints."""
        first = np.flatnonzero(self.part[:len(self.part) - size + 1] == self.part[size - 1:]) if len(self.part) >= size else np.zeros(0, np.int64)
        found, proof = (mixed(h.runs(p, first, first + size) + langs[first]) for h, p in zip(self.hashes, self.prints))
        return first, found >> np.uint64(64 - self.bits), proof


def _pieces(text: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the buffer into runs of about CHUNK bytes that end where a part of a text ends."""
    start = 0
    while start < len(text):
        stop = start + CHUNK
        while stop < len(text):
            breaks = np.flatnonzero(_KIND[text[stop:stop + CHUNK]] == 2)
            if len(breaks):
                stop += int(breaks[0]) + 1
                break
            stop += CHUNK
        yield start, min(stop, len(text))
        start = stop


def _occurrences(batch: pa.RecordBatch, size: int, bits: int, frequent: np.ndarray | None, hashes) -> Iterator[dict[str, np.ndarray]]:
    """N-grams of ``size`` words whose two shorter ones are both marked in ``frequent``. The place of
    one is its first byte in the text, times 2 ** 32, plus its length."""
    column = batch["text"]
    buffers, wide = column.buffers(), pa.types.is_large_binary(column.type)
    ends = np.frombuffer(buffers[1], np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    text = np.frombuffer(buffers[2], np.uint8)[ends[0]:ends[-1]]
    ends, langs, address = ends - ends[0], batch["lang_print"].to_numpy().view(np.uint64), batch["address"].to_numpy()
    for start, stop in _pieces(text):
        words = Words(text[start:stop], bits, hashes)
        docs = np.searchsorted(ends, words.starts + start, side="right") - 1
        first, found, proof = words.grams(size, langs[docs])
        if frequent is not None:
            near = np.zeros(len(docs) + 1, bool)
            at, shorter, _ = words.grams(size - 1, langs[docs])
            near[at] = is_marked(frequent, shorter)
            keep = near[first] & near[first + 1]
            first, found, proof = first[keep], found[keep], proof[keep]
        begin, doc = words.starts[first], docs[first]
        yield {"print": found.view(np.int64), "proof": proof.view(np.int64), "copies": np.ones(len(first), np.int64), "address": address[doc],
               "place": (begin + start - ends[doc] << 32) + words.ends[first + size - 1] - begin}


def _bit(prints):
    return prints & np.uint64(FILTER_BITS - 1)


def is_marked(table: np.ndarray, prints: np.ndarray) -> np.ndarray:
    at = _bit(prints.view(np.uint64))
    return (table[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _mark(table: pa.Table) -> pa.Table:
    """One part of the table of frequent phrases, as bytes."""
    size = FILTER_BITS // FILTER_PARTS
    at = _bit(table["print"].to_numpy().view(np.uint64)).astype(np.int64)
    bits = np.zeros(size, bool)
    bits[at % size] = True
    return pa.Table.from_pydict({"part": pa.array([int(at[0]) // size], pa.int32()), "bits": [np.packbits(bits, bitorder="little").tobytes()]})


def filter_of(prints: DataFrame) -> np.ndarray:
    """A table of FILTER_BITS bits, one set for each fingerprint in ``prints``."""
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    part = F.shiftright(F.col("print").bitwiseAND(F.lit(FILTER_BITS - 1)), (FILTER_BITS // FILTER_PARTS).bit_length() - 1)
    rows = prints.select("print", part.alias("part")).groupBy("part").applyInArrow(_mark, "part int, bits binary").collect()
    step = FILTER_BITS // 8 // FILTER_PARTS
    for row in rows:
        table[row["part"] * step:(row["part"] + 1) * step] = np.frombuffer(row["bits"], np.uint8)
    return table


def _merged(found: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """One row for each fingerprint and proof, with the sum of copies and one pointer."""

    def column(name):  # one at a time, since together they take most of a task's memory
        return np.concatenate([x[name] for x in found])

    prints = column("print")
    if not len(prints):
        return found[0]
    order = np.argsort(prints)
    prints, proofs = prints[order], column("proof")[order]
    new = np.concatenate([[0], np.flatnonzero((prints[1:] != prints[:-1]) | (proofs[1:] != proofs[:-1])) + 1])
    del prints, proofs
    return {k: np.add.reduceat(column(k)[order], new) if k == "copies" else column(k)[order[new]] for k in found[0]}


def count_grams(texts: DataFrame, size: int, frequent: np.ndarray | None, bits: int = 64, merge: bool = True) -> DataFrame:
    """Counts of the n-grams in ``texts`` (``text, lang_print, address``): one row for each task's
    equal ones, or for each occurrence without ``merge``."""
    spark = texts.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(frequent)

    def run(batches):
        hashes, held, rows = (Polynomial(1), Polynomial(2)), [], 0
        for found in (x for batch in batches if len(batch) for x in _occurrences(batch, size, bits, shared.value, hashes)):
            if not merge:
                yield pa.RecordBatch.from_pydict(found)
                continue
            held.append(_merged([found]))
            rows += len(held[-1]["print"])
            if rows >= GATHERED:
                held = [_merged(held)]
                rows = len(held[0]["print"])
                if rows >= GATHERED // 2:
                    yield pa.RecordBatch.from_pydict(held[0])
                    held, rows = [], 0
        if held:
            yield pa.RecordBatch.from_pydict(_merged(held))

    return texts.mapInArrow(run, COUNTS)


def read_phrases(texts: DataFrame, pointers: DataFrame) -> DataFrame:
    """``pointers`` with the ``lang`` and the ``phrase`` that they point to, words joined by one blank.

    Only documents with a pointer are moved, each once."""
    wanted = write_scratch(pointers.select("address").distinct(), "pointed-documents")
    held = texts.join(F.broadcast(wanted) if wanted.count() <= NAMED else wanted, "address", "left_semi")
    held = held.dropDuplicates(["address"]).select("address", "lang", F.col("text").alias("_text"))
    phrase = F.decode(F.expr("substring(_text, cast(shiftright(place, 32) as int) + 1, cast(place & 4294967295 as int))"), "UTF-8")
    phrase = F.regexp_replace(F.translate(phrase, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), r"[\x20\x09]+", " ")
    return pointers.join(held, "address").withColumn("phrase", phrase).drop("_text", "address", "place")


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30, bits: int = 64) -> DataFrame:
    """Phrases of 1 to ``longest`` words that occur ``least`` times or more in texts of one language:
    ``lang, phrase, size, copies``.

    A phrase can only be frequent if the two phrases that it holds, without its last and without its
    first word, are. So each length is counted after the one before it, and n-grams with a rare part
    are never sent. ``bits`` is the width of the fingerprint. Null texts are empty, null languages
    are ``und``."""
    lang = F.coalesce(F.col("lang"), F.lit("und"))
    texts = docs.select(F.encode(F.concat(F.coalesce("text", F.lit("")), F.lit("\n")), "UTF-8").alias("text"), lang.alias("lang"),
                        F.xxhash64(lang).alias("lang_print"), F.xxhash64("doc_id", lang, "text").alias("address"))
    source, exact, again, marks = texts.select("text", "lang_print", "address"), [], [], None
    for size in range(1, longest + 1):
        # the pointer with the smallest address: all phrases then point to a small part of the documents
        counts = count_grams(source, size, marks, bits).repartition("print").groupBy("print").agg(
            F.sum("copies").alias("copies"), F.min("address").alias("address"), F.min_by("place", "address").alias("place"),
            (F.min("proof") != F.max("proof")).alias("shared"))
        counts = write_scratch(counts.filter(F.col("copies") >= least), "phrase-counts").withColumn("size", F.lit(size))
        exact.append(counts.filter("not shared").select("size", "copies", "address", "place"))
        shared = counts.filter("shared").select("print")
        if not shared.isEmpty():
            every = count_grams(source, size, marks, bits, merge=False).join(shared, "print", "left_semi")
            again.append(every.select(F.lit(size).alias("size"), "copies", "address", "place"))
        marks = filter_of(counts)
    found = read_phrases(texts, reduce(DataFrame.unionAll, exact))
    if again:
        counted = read_phrases(texts, reduce(DataFrame.unionAll, again)).groupBy("lang", "phrase", "size").agg(F.sum("copies").alias("copies"))
        found = found.unionByName(counted.filter(F.col("copies") >= least))
    return found.select("lang", "phrase", "size", "copies")


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2000, scale: int = 2_000_000,
                 inside: int = 80, bits: int = 64) -> DataFrame:
    """The ``top`` phrases of each language whose parts occur mostly together.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut with the lowest score, which is
    ``scale * a / (l + r)`` rounded down; ``n`` counts the words of the language. Phrases with
    ``inside`` percent or more of their occurrences within one longer phrase are left out. Ties go to
    the earlier cut, then to the more frequent phrase, then to the order of its bytes. A language
    without frequent phrases has no rows; texts without words count for nothing."""
    known = write_scratch(frequent_phrases(docs, longest, least, bits), "phrases")
    word = r"[^\x20\x09.,;:!?\x0A-\x0D]+"
    total = docs.groupBy(F.coalesce("lang", F.lit("und")).alias("lang")).agg(
        F.sum(F.coalesce(F.regexp_count("text", F.lit(word)), F.lit(0)).cast("long")).alias("n"))
    words = F.split("phrase", " ")
    long = known.filter("size > 1").withColumn("words", words)

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    counts = known.select("lang", "phrase", "copies")
    cut = (long.select("lang", "phrase", "words", F.col("copies").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"), "size")
           .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
           .join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"]))
    score = F.expr(f"cast({scale} as decimal(12, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r)")
    best = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    scored = cut.groupBy("lang", "phrase", "a").agg(best.alias("best")).select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    spans = F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), i -> array_join(slice(words, i, n), ' '))))")
    held = (long.filter("size > 2").select("lang", F.explode(spans).alias("phrase"), "copies")
            .groupBy("lang", "phrase").agg(F.max("copies").alias("longer")))
    kept = scored.join(held, ["lang", "phrase"], "left").filter(
        F.coalesce(F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * inside, F.lit(True)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (kept.withColumn("rank", rank).filter(F.col("rank") <= top).join(total, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language in the documents of a data folder."""
    return collocations(documents(spark, data_dir))
