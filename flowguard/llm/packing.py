"""Packing documents into training sequences of fixed length by local search."""

import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.llm.common import documents, write_scratch
from flowguard.session import ship_package

#: Tokens of a sequence.
CAPACITY = 2048
#: Pieces that are packed together; what they leave open is at most a few sequences.
GROUP = 40_000
#: The same for pieces in training order, and the least number of groups that a run is divided into:
#: the two readings of a document lie a quarter of the run apart or more, so no group has both.
ORDERED_GROUP = 4000
LEAST_GROUPS = 8
#: Words whose ids a worker remembers.
REMEMBERED = 1_000_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


class _WordIds(dict):
    """Token ids (little-endian 32-bit) of words between white space, each encoded once. The
    tokenizer drops white space, so a text's ids are those of its words in a row."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self.tokenizer.encode(word.decode("utf-8", "surrogatepass"), add_special_tokens=False).ids
        self[word] = packed = np.array(ids, "<u4").tobytes()
        return packed


@cache
def _word_ids(tokenizer_json: str) -> _WordIds:
    return _WordIds(tokenizer_json)


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, position: str | None = None) -> DataFrame:
    """The pieces of every text: its token ids and an end mark (id 0), cut after ``capacity`` tokens.

    The tokenizer must drop white space. Null and empty texts consist of the end mark alone. Pieces
    have the ``position`` of their document, null unless a column is named."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def run(batches):
        ids_of = _word_ids(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text, place in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "position"))):
                ids = b"".join(map(ids_of.__getitem__, (text or "").encode("utf-8", "surrogatepass").split())) + bytes(4)
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part), place))
            columns = list(zip(*rows)) or [()] * 6
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], [*PIECE_COLUMNS, "position"])

    place = (F.col(position) if position else F.lit(None)).cast("double").alias("position")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", place).mapInArrow(run, PIECE_SCHEMA + ", position double")


class _Bins:
    """Sequences under construction, findable by their open room."""

    def __init__(self, capacity: int):
        self.capacity, self.bins, self.free, self.by_free, self.open = capacity, [], [], {}, 0

    def _file(self, b: int) -> None:
        self.by_free.setdefault(self.free[b], set()).add(b)
        self.open |= 1 << self.free[b]

    def _unfile(self, b: int) -> None:
        same = self.by_free[self.free[b]]
        same.remove(b)
        if not same:
            self.open &= ~(1 << self.free[b])

    def change(self, b: int, give: list, take: list, sizes: list) -> None:
        self._unfile(b)
        for i in give:
            self.bins[b].remove(i)
            self.free[b] += sizes[i]
        for i in take:
            self.bins[b].append(i)
            self.free[b] -= sizes[i]
        self._file(b)

    def fullest_with(self, room: int, but: int = -1) -> int | None:
        """The sequence with the least open room that still takes ``room`` tokens."""
        rest = self.open >> room << room
        while rest:
            free = (rest & -rest).bit_length() - 1
            if found := self.by_free[free] - {but}:
                return min(found)
            rest &= rest - 1
        return None

    def add(self, i: int, size: int) -> None:
        b = self.fullest_with(size)
        if b is None:
            b = len(self.bins)
            self.bins.append([])
            self.free.append(self.capacity)
            self._file(b)
        self.change(b, [], [i], {i: size})


def _exchange(state: _Bins, sizes: list, donor: int, partners: list[int]) -> bool:
    """Make the first exchange that moves tokens from ``donor`` to a fuller sequence: a piece
    against a smaller one, a piece against two, or two against one. Each raises the sum of squared
    fills, so the search ends."""
    own = sorted(state.bins[donor], key=lambda i: -sizes[i])
    give = [([i], sizes[i]) for i in own] + [([i, j], sizes[i] + sizes[j]) for n, i in enumerate(own) for j in own[n + 1:]]
    best, move = 0, None
    for b in partners:
        free, theirs = state.free[b], state.bins[b]
        if b == donor or not free or free > state.free[donor]:
            continue
        take = [([i], sizes[i]) for i in theirs]
        pairs = [([i, j], sizes[i] + sizes[j]) for n, i in enumerate(theirs) for j in theirs[n + 1:]]
        for out, given in give:
            for back, taken in take + pairs if len(out) == 1 else take:
                if best < given - taken <= free:
                    best, move = given - taken, (b, out, back)
        if best == free:
            break
    if move is None:
        return False
    b, out, back = move
    state.change(donor, out, back, sizes)
    state.change(b, back, out, sizes)
    return True


def pack(sizes: list[int], capacity: int = CAPACITY, partners: int = 48, patience: int = 64) -> list[list[int]]:
    """Positions of ``sizes`` packed into few groups of at most ``capacity`` in sum.

    Starts from a best fit in falling order. Then the emptiest sequence is emptied: its pieces move
    to where they fit, or are exchanged with one of the ``partners`` sequences with the most open
    room. After ``patience`` sequences in a row that could not be emptied the search ends."""
    state = _Bins(capacity)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        state.add(i, sizes[i])
    failed, total = set(), sum(sizes)
    while len(state.bins) - len(state.by_free.get(capacity, ())) > -(-total // capacity) and len(failed) < patience:
        loose = sorted((b for b, free in enumerate(state.free) if 0 < free < capacity), key=lambda b: -state.free[b])
        donor = next((b for b in loose if b not in failed), None)
        if donor is None:
            break
        while state.bins[donor]:
            for i in sorted(state.bins[donor], key=lambda i: -sizes[i]):
                if (b := state.fullest_with(sizes[i], donor)) is not None and state.free[b] <= state.free[donor]:
                    state.change(donor, [i], [], sizes)
                    state.change(b, [], [i], sizes)
                    break
            else:
                if not _exchange(state, sizes, donor, loose[:partners]):
                    failed.add(donor)
                    break
    return [b for b in state.bins if b]


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, ordered: bool = False) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (place in the sequence, without gaps) to every piece.

    Pieces are dealt out evenly by a hash and packed in groups of GROUP. If ``ordered``, groups are
    smaller and consist of pieces with consecutive ``position``; ``sequence_id`` rises with the mean
    place of a sequence's pieces in the group, and from group to group. A retried task packs the
    same groups in the same order."""
    ship_package(pieces.sparkSession)
    group, spare = GROUP, 0
    if ordered:
        pieces = write_scratch(pieces, "pieces")
        total = pieces.count()
        group = min(ORDERED_GROUP, max(-(-total // LEAST_GROUPS), 1))
        spare = group // 2  # tasks differ a little in size: a short rest joins the last group
        tasks = min(-(-total // group), int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        keys = ["position", F.xxhash64("doc_id", "piece"), *PIECE_COLUMNS]
        dealt = pieces.repartitionByRange(max(tasks, 1), *keys).sortWithinPartitions(*keys)
    else:
        key = F.xxhash64("doc_id", "piece")
        dealt = pieces.select(*PIECE_COLUMNS).repartition(key).sortWithinPartitions(key, *PIECE_COLUMNS)

    def packed(table: pa.Table, sequence: int):
        bins = pack(table["length"].to_pylist(), capacity)
        if ordered:
            bins = sorted(map(sorted, bins), key=lambda b: (sum(b) / len(b), b))
        order = np.array([i for b in bins for i in b], np.int64)
        size = table["length"].to_numpy()[order]
        first = np.cumsum([0] + [len(b) for b in bins[:-1]])
        ends = np.cumsum(size)
        offset = ends - size - np.repeat((ends - size)[first], [len(b) for b in bins])
        ids = sequence + np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        out = table.take(pa.array(order)).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset))
        return len(bins), out.to_batches()

    def run(batches):
        waiting, rows, sequence = [], 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            waiting.append(batch)
            rows += len(batch)
            while rows >= group + spare:
                table = pa.Table.from_batches(waiting)
                used, out = packed(table.slice(0, group), sequence)
                yield from out
                waiting, rows, sequence = table.slice(group).to_batches(), rows - group, sequence + used
        if rows:
            yield from packed(pa.Table.from_batches(waiting), sequence)[1]

    return dealt.select(*PIECE_COLUMNS).mapInArrow(run, PIECE_SCHEMA + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, position: str | None = None) -> DataFrame:
    """Pack all ``docs`` (``doc_id``, ``text``) into sequences of ``capacity`` tokens: one row per
    piece. Only texts that are longer than a sequence are cut. Repeated rows are packed each time.
    If a column is named as ``position``, the sequences follow its order."""
    return pack_pieces(cut_documents(docs, tokenizer_file, capacity, position), capacity, position is not None)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens. ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    return pack_documents(documents(spark, data_dir), tokenizer_path(tokenizer_dir, "word_bpe_49k.json"))


def tokenizer_path(folder: str | None, name: str) -> str:
    import os
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
