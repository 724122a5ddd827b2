"""Quality rules: the lines of a text are labelled as content or boilerplate, and texts that are
mostly content stay.

The labels of a text's lines come from a linear-chain conditional random field: each line is judged
by its own traits and by the label of the line before, and Viterbi decoding finds the best sequence
of labels."""

from string import ascii_uppercase, punctuation
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.llm.common import documents
from flowguard.session import ship_package
from flowguard.sources.tables import load_table

#: Labelled texts of each class that the model is fitted on at most, chosen by a hash of their id.
TRAINING_TEXTS = 1000
#: Lines of one training sequence. Longer texts are fitted on as several sequences.
SEQUENCE_LINES = 60
SYMBOLS, MARKS, CAPITALS = b"#*$%&|<>", punctuation.encode(), ascii_uppercase.encode()
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
RESULT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, content_share double")


class LineModel(NamedTuple):
    """``traits``: weights for content; ``steps``: scores of (label before, label), 1 is content."""
    traits: np.ndarray
    steps: np.ndarray


def count_in(text: bytes, characters: bytes) -> int:
    """Occurrences of some ASCII characters."""
    return len(text) - len(text.translate(None, characters))


def line_traits(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Traits of each line that has a word, and its length. Shares lie between 0 and 1."""
    rows, chars, seen = [], [], set()
    for line in text.encode("utf-8", "surrogatepass").split(b"\n"):
        words = line.split()
        if not words:
            continue
        n = len(line)
        rows.append((1.0, min(len(words), 20) / 20, min(count_in(line, SYMBOLS) * 10 / n, 1.0), min(count_in(line, MARKS) * 5 / n, 1.0), count_in(line, CAPITALS) / n,
                     len(set(words)) / len(words), float(line in seen), float(words[-1][-1:] in b".!?")))
        seen.add(line)
        chars.append(n)
    return np.array(rows).reshape(-1, 8), np.array(chars, np.int64)


def _log_sum(a, axis):
    top = a.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(a - top).sum(axis=axis))


def joined_parts(sequences: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each sequence of the rarer label, half of it next to half of one of the other label; which
    comes first changes from pair to pair."""
    good, bad = ([s for s in sequences if s[1][0] == k] for k in (1, 0))
    order = np.random.default_rng(0).permutation(max(len(good), len(bad)))
    longer, shorter = (good, bad) if len(good) > len(bad) else (bad, good)
    pairs = [(longer[i], s) if k % 2 else (s, longer[i]) for k, (i, s) in enumerate(zip(order, shorter))]
    return [tuple(np.concatenate([part[: len(part) // 2 + 1] for part in parts]) for parts in zip(*pair)) for pair in pairs]


def fit_lines(texts: list[str], content: list[int], rounds: int = 100, rate: float = 0.1, penalty: float = 1e-3) -> LineModel:
    """Fit the field by gradient steps on its log likelihood. All lines of a good text count as
    content and all lines of a bad one as boilerplate. Sequences that join a part of a good and a part of
    a bad text teach how labels change within a text."""
    cut = [(x[i:i + SEQUENCE_LINES], y) for x, y in ((line_traits(t)[0], y) for t, y in zip(texts, content)) for i in range(0, len(x), SEQUENCE_LINES)]
    cut = [(x, np.full(len(x), y)) for x, y in cut]
    cut = sorted(cut + joined_parts(cut), key=lambda c: -len(c[0]))
    if not cut:
        return LineModel(np.zeros(8), np.zeros((2, 2)))
    lengths = np.array([len(x) for x, _ in cut])
    x = np.zeros((len(cut), lengths[0], 8))
    for k, (rows, _) in enumerate(cut):
        x[k, :len(rows)] = rows
    y = np.zeros(x.shape[:2], int)
    for k, (_, labels) in enumerate(cut):
        y[k, :len(labels)] = labels
    live = np.arange(lengths[0]) < lengths[:, None]
    changes = np.bincount((2 * y[:, :-1] + y[:, 1:])[live[:, 1:]], minlength=4)  # how often each label follows each
    active = live.sum(axis=0)  # sequences are sorted, so the first ones are still running
    theta, moment, scale, total = np.zeros(12), np.zeros(12), np.zeros(12), lengths.sum()
    for t in range(1, rounds + 1):
        steps = theta[8:].reshape(2, 2)
        score = np.zeros((*x.shape[:2], 2))
        score[..., 1] = x @ theta[:8]
        forward, backward = score.copy(), np.zeros_like(score)
        for i in range(1, lengths[0]):
            n = active[i]
            forward[:n, i] += _log_sum(forward[:n, i - 1, :, None] + steps, 1)
        for i in range(lengths[0] - 2, -1, -1):
            n = active[i + 1]
            backward[:n, i] = _log_sum(steps + (score[:n, i + 1] + backward[:n, i + 1])[:, None], 2)
        whole = _log_sum(forward[np.arange(len(cut)), lengths - 1], 1)
        one = np.where(live, np.exp(forward[..., 1] + backward[..., 1] - whole[:, None]), 0)
        slope = np.zeros(12)
        slope[:8] = np.einsum("si,sif->f", np.where(live, y - one, 0), x)
        pair = np.exp(forward[:, :-1, :, None] + steps + (score + backward)[:, 1:, None, :] - whole[:, None, None, None])
        slope[8:] = -np.where(live[:, 1:, None, None], pair, 0).sum(axis=(0, 1)).ravel()
        slope[8:] += changes
        slope = slope / total - penalty * theta
        moment, scale = 0.9 * moment + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        theta += rate * moment / (1 - 0.9**t) / (np.sqrt(scale / (1 - 0.99**t)) + 1e-8)
    return LineModel(theta[:8], theta[8:].reshape(2, 2))


def label_lines(model: LineModel, traits: np.ndarray) -> np.ndarray:
    """The most probable sequence of labels (1: content) by Viterbi decoding."""
    (stay0, up), (down, stay1) = model.steps.tolist()
    zero, one, back = 0.0, 0.0, []
    for k, own in enumerate((traits @ model.traits).tolist()):
        if k:
            from0, from1 = one + down > zero + stay0, one + stay1 >= zero + up
            back.append((from0, from1))
            zero, one = (one + down if from0 else zero + stay0), (one + stay1 if from1 else zero + up)
        one += own
    labels = [int(one >= zero)] if len(traits) else []
    for pair in reversed(back):
        labels.append(int(pair[labels[-1]]))
    return np.array(labels[::-1], np.int64)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three which occurs at least twice in the text."""
    if len(words) < 4:
        return 0
    number = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    pairs = pd.factorize(ids[:-1] * len(number) + ids[1:])[0]
    windows = pd.factorize(pairs[:-1] * len(number) + ids[2:])[0]
    again = np.flatnonzero(np.bincount(windows)[windows] > 1)
    inside = np.zeros(len(words), bool)
    for k in range(3):
        inside[again + k] = True
    return int(inside.sum())


def train_lines(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> LineModel:
    """Fit on at most ``limit`` labelled texts of each class (``labels``: ``doc_id``, ``quality``)."""
    marked = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna()
    chosen = [marked.filter(F.col("quality") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit) for k in (0, 1)]
    rows = (docs.select("doc_id", "text").dropna().join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")
            .select("doc_id", "quality", "text").toPandas().sort_values("doc_id"))
    return fit_lines(rows["text"].tolist(), rows["quality"].tolist())


def judge_quality(docs: DataFrame, model: LineModel, least_content: float = 0.5) -> DataFrame:
    """Counts and verdict for every text of ``docs`` (``doc_id``, ``text``).

    A text fails outright with fewer than 50 words, or if over half of them lie in repeated windows
    of three words. Others stay if at least ``least_content`` of their characters are in lines of
    content. Null and empty texts have no words and fail."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(text):
        raw = text.encode("utf-8", "surrogatepass")
        words = raw.split()
        lines = [x for x in raw.split(b"\n") if x.strip()]
        repeats = repeated_words(words)
        failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
        traits, chars = line_traits(text)
        share = float(chars @ label_lines(shared.value, traits) / chars.sum()) if len(chars) else 0.0
        white = count_in(raw, b" \t\n\v\f\r")
        return (len(words), len(text) - white, count_in(raw, SYMBOLS), len(lines) - len(set(lines)), repeats, failed, not failed and share >= least_content, share)

    names = [x.split()[0] for x in RESULT.split(", ")]

    def run(batches):
        for batch in batches:
            columns = list(zip(*[judge(t or "") for t in batch["text"].to_pylist()])) or [()] * 8
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns, kinds)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, RESULT)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it stays."""
    docs = documents(spark, data_dir)
    return judge_quality(docs, train_lines(docs, load_table(spark, data_dir, "labels")))
