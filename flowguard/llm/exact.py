"""Exact duplicates against a stored history, found through a minimal perfect hash.

The distinct digests of the history lie in shards. In each shard a minimal perfect hash gives every
digest a slot of its own; the slot holds the whole digest and the locator of the document that
stays. A new digest is looked up in its shard and compared byte by byte: equal ones repeat the
history, the others form groups of their own."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.llm.common import WHITE_SPACE, documents, keep_documents, write_scratch
from flowguard.session import ship_package

#: Shards of the index. A task holds one shard: 60 bytes for each of its distinct digests.
SHARDS = 2048
INDEX_SCHEMA = "shard int, level_sizes binary, level_bits binary, digests binary, doc_ids binary, chars binary, copies binary"
GROUP_SCHEMA = "digest binary, keep_id long, group_size long"


def _positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Place of each digest (four 64-bit words) in a level of the hash."""
    h = np.full(len(words), (level * 0x9E3779B97F4A7C15 + 1) & 0xFFFFFFFFFFFFFFFF, np.uint64)
    for k in range(4):
        h = (h ^ words[:, k]) * np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
    return (h % np.uint64(size)).astype(np.int64)


def build_hash(words: np.ndarray):
    """Minimal perfect hash of distinct digests: (size of each level, marked places).

    A digest that is alone at its place in a level marks it; the others go on to the next level. A
    digest's slot is the number of marked places before its own."""
    sizes, bits, left, level = [], [], words, 0
    while len(left):
        size = len(left) * 3 // 2 + 1
        at = _positions(left, level, size)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        left, level = left[~alone[at]], level + 1
    return np.array(sizes, np.int64), np.concatenate(bits) if bits else np.zeros(0, bool)


def find_slots(words: np.ndarray, sizes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The slot of each digest, -1 where no level marks it. One that the hash wasn't built for may
    get a slot as well: compare the digest there."""
    slots = np.full(len(words), -1)
    before, open_, start = np.cumsum(bits) - 1, np.arange(len(words)), 0
    for level, size in enumerate(sizes):
        at = start + _positions(words[open_], level, size)
        slots[open_[bits[at]]] = before[at[bits[at]]]
        open_, start = open_[~bits[at]], start + size
    return slots


def _words(digests: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)


def _numbers(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy().astype(np.int64)


def _build_shard(table: pa.Table) -> pa.Table:
    words = _words(table["digest"])
    sizes, bits = build_hash(words)
    order = np.argsort(find_slots(words, sizes, bits))
    return pa.Table.from_pydict({
        "shard": pa.array([table["shard"][0].as_py()], pa.int32()), "level_sizes": [sizes.tobytes()], "level_bits": [np.packbits(bits).tobytes()],
        "digests": [words[order].tobytes()]} | {k: [_numbers(table, k)[order].tobytes()] for k in ("doc_ids", "chars", "copies")})


def _look_up(new: pa.Table, index: pa.Table) -> pa.Table:
    """All groups of a shard: those of the history with what joins them, then the new ones."""
    words, ids, chars, copies = _words(new["digest"]), *(_numbers(new, k) for k in ("doc_ids", "chars", "copies"))
    if len(index):
        row = index.to_pylist()[0]
        sizes = np.frombuffer(row["level_sizes"], np.int64)
        bits = np.unpackbits(np.frombuffer(row["level_bits"], np.uint8), count=sizes.sum()).astype(bool)
        old_words = np.frombuffer(row["digests"], np.uint64).reshape(-1, 4)
        old_ids, old_chars, old_copies = (np.frombuffer(row[k], np.int64).copy() for k in ("doc_ids", "chars", "copies"))
        slots = find_slots(words, sizes, bits)
        known = slots >= 0
        known[known] = (old_words[slots[known]] == words[known]).all(axis=1)
        at = slots[known]
        old_copies[at] += copies[known]
        better = (chars[known] > old_chars[at]) | ((chars[known] == old_chars[at]) & (ids[known] < old_ids[at]))
        old_ids[at[better]] = ids[known][better]
        words, ids, copies = (np.concatenate([old, x[~known]]) for old, x in ((old_words, words), (old_ids, ids), (old_copies, copies)))
    return pa.Table.from_pydict({"digest": pa.array([w.tobytes() for w in words], pa.binary()), "keep_id": pa.array(ids, pa.int64()), "group_size": pa.array(copies, pa.int64())})


def text_digest(text: Column) -> Column:
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def digest_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, length and SHA-256 of each text without its white space. Null counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.length(text).cast("long").alias("chars"), F.unhex(text_digest(text)).alias("digest"))


def _groups(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: its copies, and the longest one, of the smallest id. Tasks
    combine their own rows first, so a text with very many copies moves once per task."""
    best = F.min(F.struct((-F.col("chars")).alias("chars"), "doc_id"))
    return (digests.filter(F.col("doc_id").isNotNull()).groupBy("digest").agg(best.alias("best"), F.count("*").alias("copies"))
            .select(F.pmod(F.xxhash64("digest"), F.lit(SHARDS)).cast("int").alias("shard"), "digest", F.col("best.doc_id").cast("long").alias("doc_ids"),
                    (-F.col("best.chars")).alias("chars"), "copies"))


def build_index(history: DataFrame) -> DataFrame:
    """The index of a history (``doc_id, chars, digest``), one row per shard; write it to keep it."""
    ship_package(history.sparkSession)
    return _groups(history).groupBy("shard").applyInArrow(_build_shard, INDEX_SCHEMA)


def group_copies(new: DataFrame, index: DataFrame) -> DataFrame:
    """The groups of equal texts over the indexed history and the ``new`` digests together: one row
    per distinct digest with the id that stays and the number of copies."""
    ship_package(new.sparkSession)
    return _groups(new).groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(_look_up, GROUP_SCHEMA)


def find_copies(docs: DataFrame) -> DataFrame:
    """Exact duplicates among ``docs`` (``doc_id``, ``text``); other columns are ignored.

    Texts are equal when they differ in white space only. The longest original stays, of several
    the one with the smallest id. Half of the documents (by a hash of their id) make the history,
    the other half is looked up in it. Rows with a null id belong to no group and stay alone. Rows
    that repeat an id with an equal text count as copies and share its verdict."""
    digests = write_scratch(digest_texts(docs), "digests")
    old = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    index = write_scratch(build_index(digests.filter(old)), "digest-index")
    groups = group_copies(digests.filter(~old), index)
    found = digests.join(groups, "digest", "left")
    known = F.col("doc_id").isNotNull()
    return found.select(
        "doc_id", F.when(known, F.col("keep_id")).alias("keep_id"), F.when(known, F.col("group_size")).otherwise(F.lit(1)).cast("long").alias("group_size"),
        (~known | (F.col("doc_id") == F.col("keep_id"))).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without exact duplicates, all columns unchanged. Rows that share an id stay if their texts
    differ. Rows without an id all stay."""
    return keep_documents(docs, find_copies(docs).filter("kept").select("doc_id", "text_sha256"), text_digest(docs["text"]))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the equal one that stays, and the size of its group."""
    return find_copies(documents(spark, data_dir))
