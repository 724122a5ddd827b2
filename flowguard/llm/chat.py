"""Chat formatting with a loss mask that follows token offsets.

A conversation becomes one text in which marks open and close every turn. It is encoded once, with
the offset of each token; a token bears loss if its span meets the text of a trained role. The marks
are tokens of their own, so no token reaches over the border of a turn."""

import re
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.session import ship_package

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings of this template and of others in use. In a text their first character gets a
#: backslash after it, and one more if some are there already, so that the change can be undone.
CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\]|<SYS>>|</SYS>>)")
ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\]|<SYS>>|</SYS>>)")
OUTPUT = "conv_id long, formatted string, input_ids array<int>, token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The formatted conversation and the span of each turn's text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = TURN + escape(role) + TEXT, escape(text)
        parts += [head, body, END]
        spans.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, as they were before formatting."""
    return [tuple(map(unescape, turn.removesuffix(END).split(TEXT))) for turn in formatted.split(TURN)[1:]]


def loss_mask(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens meet one of the ``spans``. Both lists are sorted, so a binary search finds the
    first span that ends after a token starts."""
    spans = spans[spans[:, 1] > spans[:, 0]]
    if not len(spans):
        return np.zeros(len(starts), bool)
    at = np.searchsorted(spans[:, 1], starts, side="right")
    return (at < len(spans)) & (spans[np.minimum(at, len(spans) - 1), 0] < ends)


@cache
def _tokenizer(tokenizer_json: str):
    from tokenizers import Tokenizer, processors
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # blanks belong to their tokens
    tokenizer.add_special_tokens([TURN, TEXT, END])
    return tokenizer


def format_conversations(conversations: DataFrame, tokenizer_file: str, trained_roles=("assistant",)) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations`` (``conv_id, turn, role, text``): the formatted
    text, its token ids with their offsets in code points, and the loss mask.

    Rows are taken by ``turn``, those without one last; rows of the same turn by role, then text. Every row is a turn, repeated
    ones too. Null roles and texts count as empty. Rows are sorted on disk if need be, and a task
    holds one conversation at a time."""
    ship_package(conversations.sparkSession)
    shared = conversations.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())
    trained = set(trained_roles)

    def formatted(conv_id, turns):
        text, spans = render(turns)
        encoded = _tokenizer(shared.value).encode(text, add_special_tokens=False)
        offsets = np.array(encoded.offsets, np.int64).reshape(-1, 2)
        mask = loss_mask(offsets[:, 0], offsets[:, 1], spans[[role in trained for role, _ in turns]])
        return conv_id, text, encoded.ids, offsets[:, 0], offsets[:, 1], mask

    def table(rows):
        kinds = [pa.int64(), pa.string(), *[pa.list_(pa.int32())] * 3, pa.list_(pa.bool_())]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                          ["conv_id", "formatted", "input_ids", "token_starts", "token_ends", "loss_mask"])

    def run(batches):
        current, turns, rows, size = None, [], [], 0
        for batch in batches:
            for conv_id, role, text in zip(*(batch[k].to_pylist() for k in ("conv_id", "role", "text"))):
                if turns and conv_id != current:
                    rows.append(formatted(current, turns))
                    size, turns = size + len(rows[-1][1]), []
                    if size > 1_000_000:
                        yield table(rows)
                        rows, size = [], 0
                current = conv_id
                turns.append((role, text))
        if turns:
            rows.append(formatted(current, turns))
        yield table(rows)

    filled = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(k, F.lit("")).alias(k) for k in ("role", "text")))
    return filled.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text").mapInArrow(run, OUTPUT)


def summarize_formatted(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: counts and digests of their turns and of the text under
    the loss mask, for comparison with the source."""
    import hashlib

    ship_package(formatted.sparkSession)

    def trained_text(text, starts, ends, mask):
        """The text of each run of masked tokens. Tokens may share a character that has several bytes."""
        parts, at = [], -1
        for start, end in zip(starts[mask].tolist(), ends[mask].tolist()):
            if start > at:
                parts.append("")
            parts[-1] += text[max(start, at):end]
            at = max(at, end)
        return "".join(map(unescape, parts))

    def run(batches):
        for batch in batches:
            rows = []
            for row in zip(*(batch[k] for k in ("conv_id", "formatted", "token_starts", "token_ends", "loss_mask"))):
                text, (starts, ends, mask) = row[1].as_py(), (x.values.to_numpy(zero_copy_only=False) for x in row[2:])
                turns, under = parse(text), trained_text(text, starts, ends, mask)
                digest = hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode("utf-8", "surrogatepass"))
                rows.append((row[0].as_py(), len(turns), digest.hexdigest(), len(under), hashlib.sha256(under.encode("utf-8", "surrogatepass")).hexdigest(), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], pa.schema([(n, pa.string() if "sha256" in n else pa.int64()) for n in names]))

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
