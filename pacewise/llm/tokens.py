"""Count and produce the tokens of whole texts with a byte-level BPE tokenizer file.

Texts beyond `CHUNK_CHARS` are encoded in overlapping chunks, so memory follows the chunk and not the text. Two
neighbouring chunks are spliced where both have a token start and the split pattern always starts a new piece: after
a letter that no letter follows, or a digit that no digit follows. From such a place on, tokens do not depend on what
stands before it. Where an overlap holds no such place, it is widened until it does. A run without any such place, such
as a line of a million equal signs, is encoded as a whole; its chunks double in length, so the work stays in proportion.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewise.llm.words import slices

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
#: A splice keeps this distance from the left chunk's end, more than the split pattern or a special token looks ahead.
MARGIN_CHARS = 64
TOKEN_LIMIT = 1024
#: The published split pattern of this tokenizer family.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_STABLE = regex.compile(r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})")


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: visible Latin-1 as itself, the rest from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokenizer:
    """Token ids of texts as the tokenizer file defines them; special strings in a text are special tokens."""

    def __init__(self, path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec.get("pre_tokenizer") or {}
        vocab, merges = spec["model"]["vocab"], spec["model"].get("merges", [])
        made = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        if (
            split.get("type") != "ByteLevel"
            or split.get("add_prefix_space")
            or spec.get("normalizer")
            or made != sorted(made)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer with ids in merge order")
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in t): i for t, i in vocab.items() if t not in special}
        self._encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._n_bytes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        self._n_bytes[[*ranks.values(), *special.values()]] = [*map(len, ranks), *(len(t.encode()) for t in special)]
        self._chunk, self._overlap = chunk, overlap

    def _encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all")

    def runs(self, text: str) -> Iterator[np.ndarray]:
        """The ids of the text, in runs whose size follows the chunk."""
        start, stop, step = 0, min(len(text), self._chunk), self._chunk
        ids = self._encode(text[:stop])
        while stop < len(text):
            overlap, end = self._overlap, min(len(text), stop + step)
            while True:
                low = max(start, stop - overlap)
                if low == start:
                    ids, step = self._encode(text[low:end]), step * 2
                    break
                if _STABLE.search(text, low + 1, stop - MARGIN_CHARS):
                    right = self._encode(text[low:end])
                    if splice := self._splice(text, (start, ids), (low, right), stop):
                        place, i, j = splice
                        yield ids[:i]
                        start, ids, step = place, right[j:], self._chunk
                        break
                overlap *= 2
            stop = end
        yield ids

    def _splice(self, text, left, right, stop) -> tuple[int, int, int] | None:
        """A place proven to start a token, and the number of tokens before it in the left and the right chunk."""
        (start, ids), (low, more) = left, right
        before = len(text[start:low].encode())
        left_starts = np.cumsum(self._n_bytes[ids]) - before
        right_starts = np.cumsum(self._n_bytes[more])
        for match in _STABLE.finditer(text, low + 1, stop - MARGIN_CHARS):
            at = len(text[low : match.start()].encode())
            i, j = np.searchsorted(left_starts, at), np.searchsorted(right_starts, at)
            if i < len(ids) and j < len(more) and left_starts[i] == at == right_starts[j]:
                return match.start(), int(i) + 1, int(j) + 1
        return None

    def ids(self, text: str) -> np.ndarray:
        return self._encode(text) if len(text) <= self._chunk else np.concatenate([*self.runs(text)])

    def count(self, text: str) -> int:
        return sum(map(len, self.runs(text)))


@functools.lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    """One tokenizer per file and Python worker."""
    return Tokenizer(path)


def count_tokens(docs: DataFrame, path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """`n_bytes`, `n_tokens` and `over_limit` of each row's whole `text`, with its `doc_id`.

    A null or empty text has 0 bytes and 0 tokens. Other columns of `docs` are not read; repeated rows stay.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = tokenizer(path).count
        for batch in batches:
            for part in slices(batch):
                n = pa.array([count(t) if t else 0 for t in part.column("text").to_pylist()], pa.int64())
                n_bytes = pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), n_bytes, n, pc.greater(n, limit)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, to budget training and to find texts beyond the context limit."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer())
