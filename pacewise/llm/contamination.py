"""Find benchmark items inside training documents, reordered passages included.

Greedy string tiling: words that a document and an item share in runs are marked as tiles, the longest run first, and
no word is marked twice. Runs are found by the rolling hashes of their first `SEED` words, so only documents that share
such a seed with an item are compared. The share of an item's words under tiles is its coverage; it does not depend on
the order in which the document has the passages. An item of fewer words, such as a name or a number, says little inside a
sentence; it is only found where it fills a line.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewise.llm.columns import add_columns, unused_name
from pacewise.llm.words import NO_LETTER_OR_DIGIT, Words

SEED = 5
COVERAGE = 0.5
#: Tasks hold the items of one pass, about so many bytes of text; a larger benchmark takes more passes.
PASS_BYTES = 16_000_000
LEAKS = "array<struct<item_id: long, coverage: double, n_words: int>>"
_LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("n_words", pa.int32())]))
#: Signs and spaces beyond ASCII, and the characters of scripts that put no spaces between words.
_SIGN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def _words(texts: pa.Array) -> Words:
    """Words without case and punctuation; in scripts written without spaces every character is one."""
    if not pc.all(pc.string_is_ascii(texts)).as_py():
        texts = pc.replace_substring_regex(texts.cast(pa.large_string()), _SIGN, " ")
        texts = pc.replace_substring_regex(texts, _UNSPACED, r" \1 ")
    return Words(texts, lower=True, apart=NO_LETTER_OR_DIGIT)


def tiled(i: np.ndarray, j: np.ndarray, n_words: int) -> int:
    """Words of an item under tiles, given where seeds start in the document (`i`) and in the item (`j`)."""
    order = np.lexsort((i, i - j))
    i, j = i[order], j[order]
    first = np.ones(len(i), bool)
    first[1:] = (i[1:] != i[:-1] + 1) | (j[1:] != j[:-1] + 1)
    begin = np.flatnonzero(first)
    length = np.diff(np.append(begin, len(i))) + SEED - 1
    heap = [(-n, b, a) for n, b, a in zip(length.tolist(), j[begin].tolist(), i[begin].tolist())]
    heapq.heapify(heap)
    marked, in_item = set(), [False] * n_words
    while heap:
        n, b, a = heapq.heappop(heap)
        free = [not in_item[b + k] and a + k not in marked for k in range(-n)]
        if all(free):
            in_item[b : b - n] = [True] * -n
            marked.update(range(a, a - n))
            continue
        at = 0
        for k in range(-n + 1):  # what is still free of the run may be a shorter tile
            if k == -n or not free[k]:
                if k - at >= SEED:
                    heapq.heappush(heap, (at - k, b + at, a + at))
                at = k + 1
    return sum(in_item)


class Items:
    """The seeds of some benchmark items, ready to be looked up."""

    def __init__(self, ids: list[int], texts: list[str | None]) -> None:
        words = _words(pa.array(texts, pa.string()))
        self.ids, self.sizes = ids, np.diff(words.edge).tolist()
        parts = list(words.row_sequences(SEED, words.sequences(SEED)))
        item = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        place = np.concatenate([np.arange(len(p)) for p in parts]) if parts else np.zeros(0, int)
        seeds = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.item, self.place = seeds[order], item[order], place[order]
        self.short = []
        for n in range(1, SEED):
            of_size = np.flatnonzero(np.diff(words.edge) == n)
            if len(of_size):
                whole = words.sequences(n)[words.edge[of_size]]
                order = np.argsort(whole, kind="stable")
                self.short.append((n, whole[order], of_size[order]))

    def _places(self, words: Words, n: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where `n` words equal some of the sorted `known`: word, row, and index in `known`, one entry per match."""
        sequences = words.sequences(n)
        low = np.searchsorted(known, sequences)
        at = np.flatnonzero(known.take(low, mode="clip") == sequences) if len(known) else low[:0]
        row = np.searchsorted(words.edge, at, "right") - 1
        inside = at + n <= words.edge[row + 1]
        at, row, low = at[inside], row[inside], low[at[inside]]
        count = np.searchsorted(known, sequences[at], "right") - low
        found = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(at, count), np.repeat(row, count), found

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """Items that each text covers to `COVERAGE` or more."""
        words = _words(texts)
        at, row, seed = self._places(words, SEED, self.seeds)
        item, place = self.item[seed], self.place[seed]
        out = [[] for _ in range(len(texts))]
        order = np.lexsort((item, row))
        edges = np.flatnonzero(np.diff(row[order]) | np.diff(item[order])) + 1
        for pair in np.split(order, edges) if len(order) else ():
            r, k = int(row[pair[0]]), int(item[pair[0]])
            coverage = tiled(at[pair], place[pair], self.sizes[k]) / self.sizes[k]
            if coverage >= COVERAGE:
                out[r].append({"item_id": self.ids[k], "coverage": coverage, "n_words": self.sizes[k]})
        if self.short:
            breaks = np.flatnonzero(words.data == ord("\n"))
            line = np.searchsorted(breaks, words.start)
            starts = np.append(True, line[1:] != line[:-1])
            starts[words.edge[:-1][np.diff(words.edge) > 0]] = True
            starts = np.append(starts, True)  # after the last word
        for n, whole, of_size in self.short:
            at, row, found = self._places(words, n, whole)
            fills = starts[at] & starts[at + n]
            for k in range(1, n):
                fills &= ~starts[at + k]
            for r, k in np.unique(np.stack([row, of_size[found]], 1)[fills], axis=0).tolist():
                out[r].append({"item_id": self.ids[k], "coverage": 1.0, "n_words": n})
        return out


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` with `leaks`: the items of `benchmark` (`item_id`, `text`) that its `text` covers to a half or more.

    Each leak has the item's `item_id`, `coverage` and number of words, `n_words`.

    Words are compared without case and punctuation; in scripts written without spaces, such as Chinese, Japanese and
    Thai, every character is a word. Null and empty texts have no leaks. An item of fewer than `SEED` words is found where
    it fills a whole line or text.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    items = items.distinct()
    passes = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PASS_BYTES)
    before = unused_name(docs, "earlier_leaks")
    docs = docs.withColumn("leaks", F.array().cast(LEAKS))
    for k in range(passes):
        rows = sorted(items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect())
        known = Items([r.item_id for r in rows], [r.text for r in rows])

        def more(part: pa.RecordBatch, known: Items = known) -> list[pa.Array]:
            pairs = zip(part.column(before).to_pylist(), known.leaks(part.column("text")))
            return [pa.array([a + b for a, b in pairs], _LEAKS)]

        docs = add_columns(docs.withColumnRenamed("leaks", before), f"leaks {LEAKS}", more).drop(before)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
