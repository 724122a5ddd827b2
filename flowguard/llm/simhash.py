"""Near duplicates by SimHash: fingerprints that differ in a few bits, checked with pivot tables.

The distances of a fingerprint to many fixed reference fingerprints (pivots) are computed once. By
the triangle inequality two fingerprints are at least as far apart as any of these distances differ,
so most pairs drop out by a comparison of their tables, and only the rest is compared bit by bit."""

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flowguard.llm.common import documents, keep_documents, write_scratch
from flowguard.llm.components import smallest_reachable
from flowguard.session import ship_package

SEED = 42
BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1
#: Fixed pseudo-random references. The first also orders the fingerprints of a block.
PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, 24, np.uint64)


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words. A text of
    fewer words than a shingle is one shingle."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxh64_intdigest(joined, SEED)]
    else:
        ends = list(accumulate(len(w) + 1 for w in words))
        hashes = [xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip([0, *ends], ends[shingle - 1:])]
    by_byte = np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(by_byte[:, k], minlength=256) @ BITS_OF_BYTE for k in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed long) of every text; null counts as empty."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(t or "", shingle) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "fingerprint": pa.array(prints.view(np.int64))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def band_masks(max_bits: int) -> list[int]:
    """Bit masks such that fingerprints with at most ``max_bits`` differing bits agree under one of
    them: the 64 bits fall into ``max_bits + 2`` blocks, two of which can't hold a difference."""
    cuts = np.linspace(0, 64, max_bits + 3).round().astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(cuts, cuts[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


def _root(parent: dict, i: int) -> int:
    while (up := parent.get(i, i)) != i:
        parent[i] = parent.get(up, up)
        i = up
    return i


def link_block(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (pairs of positions) that connect all fingerprints of equal key within ``max_bits``.

    The rows are sorted by key, then by distance to the first pivot. Each is compared with the one
    before it, the second before it and so on, as long as key and first distance allow. Pairs that
    earlier links connect already are left out, so there are fewer links than rows."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    parent, group, links = {}, np.arange(len(keys)), []
    rows, lag = np.arange(1, len(keys)), 1
    while len(rows):
        rows = rows[(keys[rows] == keys[rows - lag]) & (table[rows, 0] - table[rows - lag, 0] <= max_bits)]
        open_ = rows[group[rows] != group[rows - lag]]
        near = open_[np.abs(table[open_] - table[open_ - lag]).max(axis=1, initial=0) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near - lag]) <= max_bits]
        for i in near.tolist():
            a, b = _root(parent, i), _root(parent, i - lag)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((i, i - lag))
        if len(near):
            moved = np.array(sorted(parent))
            group[moved] = [_root(parent, i) for i in moved.tolist()]
        lag += 1
        rows = rows[rows >= lag]
    return links


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between the rows of ``prints`` (``node``, distinct ``fingerprint``) that connect all
    fingerprints within ``max_bits`` of each other, through others where those exist."""
    ship_package(prints.sparkSession)

    def run(batches):
        keys, nodes, values = (np.zeros(0, np.int64) for _ in range(3))
        for batch in batches:
            keys, nodes, values = (np.concatenate([old, batch[k].to_numpy()]) for old, k in ((keys, "key"), (nodes, "node"), (values, "fingerprint")))
            links = link_block(keys, values.view(np.uint64), max_bits)
            yield pa.RecordBatch.from_pydict({k: pa.array(nodes[[x[side] for x in links]] if links else nodes[:0], pa.int64()) for side, k in enumerate("ab")})
            first = np.bitwise_count(values.view(np.uint64) ^ PIVOTS[0])  # rows that the next batch can still link to
            open_ = (keys == keys[-1:]) & (first.astype(int) >= int(first[-1]) - max_bits) if len(keys) else slice(0)
            keys, nodes, values = keys[open_], nodes[open_], values[open_]

    def signed(x):
        return F.lit(int(np.uint64(x).astype(np.int64)))

    bands = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(signed(m))) for i, m in enumerate(band_masks(max_bits))])
    keyed = prints.select("node", "fingerprint", F.explode(bands).alias("key"))
    first = F.bit_count(F.col("fingerprint").bitwiseXOR(signed(PIVOTS[0])))
    return (keyed.repartition("key").sortWithinPartitions("key", first, "node")
            .mapInArrow(run, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Two documents are linked when their fingerprints differ in ``max_bits`` bits or fewer; a
    component is named by its smallest ``doc_id``. Equal fingerprints are merged before anything
    else, so copies cost one row. Empty and null texts have fingerprint 0 and are linked like any
    other. Rows with a null ``doc_id`` get a fingerprint and no component."""
    prints = write_scratch(fingerprints(docs, shingle), "fingerprints")
    nodes = prints.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    found = smallest_reachable(near_links(nodes, max_bits))
    component = F.coalesce("component", "node").alias("component_id")
    named = nodes.join(found, "node", "left").select(F.col("fingerprint").alias("_print"), component)
    named = write_scratch(named, "components")  # dealt out afresh below, so that a very common fingerprint can be split
    joined = prints.join(named, F.col("fingerprint") == F.col("_print"), "left")
    return joined.select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id. Rows that share an id
    are told apart by their text; rows without an id all stay."""
    mark = F.xxhash64(docs["doc_id"], docs["text"])
    rows = docs.filter(docs["doc_id"].isNotNull()).select(docs["doc_id"].alias("id"), mark.alias("doc_id"), docs["text"].alias("text"))
    found = near_duplicates(rows, shingle, max_bits).select("doc_id", "component_id").distinct()
    first = rows.select("id", "doc_id").join(found, "doc_id").groupBy("component_id").agg(F.min(F.struct("id", "doc_id")).alias("first"))
    return keep_documents(docs, first.select("first.id", "first.doc_id"), mark)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near duplicates of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(documents(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
