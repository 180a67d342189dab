"""Byte-pair encoding and decoding, whole columns at a time.

A word starts as one part per byte. The pair of neighbours with the smallest rank in the
merge table becomes one part, again and again until no pair has a rank. Many words are worked
on together: a row of one array holds a word's parts, a row of another the ranks of the
boundaries between them. A step finds the smallest rank of every row, deletes that boundary
and looks up the two ranks beside it. Such rows are scanned whole at each step, so they suit
short words; the few long ones keep their ranks in a heap instead.
"""

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.llm import words
from fleetmetrics.llm.vocabulary import WordMemo, tokenizer_file

#: Rank of a pair that never merges.
NO_MERGE = np.int32(2**31 - 1)
#: Longer words, in bytes, are merged one by one with a heap.
SHORT = 96
#: Ids that are decoded together, unless one document has more.
DECODED_IDS = 1 << 20
#: Bytes of encoded words that a worker remembers. Looking words up takes as much again, and a
#: worker that decodes runs beside each one that encodes.
REMEMBERED = 24 << 20
#: Words that are split into units together.
BLOCK = 256


class PairMerger:
    """The merge table of a vocabulary: ranks of pairs of ids and what they become."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self._size = max(vocabulary.values(), default=0) + 1
        pairs = np.array([vocabulary[a] * self._size + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self._pairs, self._ranks = pairs[order], order.astype(np.int32)
        self._merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of neighbours; a negative id stands for no part."""
        wanted = left.astype(np.int64) * self._size + right
        place = np.minimum(np.searchsorted(self._pairs, wanted), len(self._pairs) - 1)
        known = (self._pairs[place] == wanted) & (left >= 0) & (right >= 0)
        return np.where(known, self._ranks[place], NO_MERGE)

    def merge(self, parts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words given as ids of their bytes, end to end; returns ids and lengths alike."""
        out = np.empty(len(lengths), object)
        starts = np.concatenate([[0], np.cumsum(lengths)])
        width = 1
        while width < SHORT:
            width, below = min(SHORT, 2 * width), width if width > 1 else 0
            chosen = np.flatnonzero((lengths > below) & (lengths <= width))
            if len(chosen):
                place = starts[chosen, None] + np.arange(width)
                inside = np.arange(width) < lengths[chosen, None]
                rows = np.where(inside, parts[np.minimum(place, len(parts) - 1)], -1)
                for at, ids in zip(chosen, self._merge_rows(rows), strict=True):
                    out[at] = ids
        for at in np.flatnonzero(lengths > SHORT):
            out[at] = self._merge_long(parts[starts[at] : starts[at + 1]].tolist())
        for at in np.flatnonzero(lengths == 0):
            out[at] = parts[:0]
        counts = np.fromiter(map(len, out), np.int64, len(out))
        return (np.concatenate(out) if len(out) else parts[:0]).astype(np.int32), counts

    def _merge_rows(self, rows: np.ndarray) -> list[np.ndarray]:
        """Merge short words, one per row, filled up with -1."""
        done: list[np.ndarray] = [rows[:0]] * len(rows)
        columns = np.arange(rows.shape[1])
        number = np.arange(len(rows))
        edge = np.full((len(rows), 1), -1, rows.dtype)
        rows = np.concatenate([rows, edge], axis=1)
        ranks = self.ranks(rows[:, :-1], rows[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            each = np.arange(len(rows))
            least = ranks[each, at]
            open_ = least < NO_MERGE
            if not open_.all():
                for n, row, size in zip(number[~open_], rows[~open_], (rows[~open_] >= 0).sum(axis=1), strict=True):
                    done[n] = row[:size]
                rows, ranks, number, at, least = rows[open_], ranks[open_], number[open_], at[open_], least[open_]
                each = np.arange(len(rows))
            if not len(rows):
                break
            # The boundary goes: all behind it moves up by one place.
            rows[each, at] = self._merged[least]
            behind = columns > at[:, None]
            rows[:, :-1] = np.where(behind, rows[:, 1:], rows[:, :-1])
            ranks[:, :-1] = np.where(behind[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = NO_MERGE
            ranks[each, at] = self.ranks(rows[each, at], rows[each, at + 1])
            before = np.flatnonzero(at)
            ranks[before, at[before] - 1] = self.ranks(rows[before, at[before] - 1], rows[before, at[before]])
        return done

    def _merge_long(self, parts: list[int]) -> np.ndarray:
        """Merge one long word; takes time in proportion to its length times the logarithm."""
        after = [*range(1, len(parts)), -1]
        before = list(range(-1, len(parts) - 1))
        ids = np.array(parts)
        heap = [(r, k) for k, r in enumerate(self.ranks(ids[:-1], ids[1:]).tolist()) if r < NO_MERGE]
        heapq.heapify(heap)
        known: dict[tuple[int, int], int] = {}

        def rank(left: int, right: int) -> int:
            pair = parts[left], parts[right]
            if pair not in known:
                known[pair] = int(self.ranks(*(np.array([p]) for p in pair))[0])
            return known[pair]

        while heap:
            least, at = heapq.heappop(heap)
            right = after[at]
            if parts[at] < 0 or right < 0 or rank(at, right) != least:
                continue  # the pair is gone
            parts[at], parts[right] = int(self._merged[least]), -1
            after[at] = after[right]
            if after[at] >= 0:
                before[after[at]] = at
                if (r := rank(at, after[at])) < NO_MERGE:
                    heapq.heappush(heap, (r, at))
            if before[at] >= 0 and (r := rank(before[at], at)) < NO_MERGE:
                heapq.heappush(heap, (r, before[at]))
        return np.array([p for p in parts if p >= 0], np.int32)


class TokenTexts:
    """Texts of ids, by a described ``tokenizers`` file; holds none of what encoding needs."""

    def __init__(self, described: dict):
        tokens = {i: t for t, i in described["model"]["vocab"].items()} | {t["id"]: t["content"] for t in described["added_tokens"]}
        self._tokens = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.string())
        self._known = self._tokens.is_valid().to_numpy(zero_copy_only=False)

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
        """The tokens of each run of ids, joined by spaces; unknown ids are left out."""
        known = (ids >= 0) & (ids < len(self._known))
        known &= self._known[np.where(known, ids, 0)]
        offsets = np.concatenate([[0], np.cumsum(known)])[starts]
        tokens = self._tokens.take(pa.array(ids[known]))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), tokens), " ")


class BytePairCodec(TokenTexts):
    """Ids of texts, and texts of ids, by a ``tokenizers`` file that marks word ends.

    The file's own normalizer and splitting are applied to each distinct word; white space
    must part words and be dropped, as it is in vocabularies with word ends. Strings of
    special tokens inside a text become their ids.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        super().__init__(described)
        model, special = described["model"], described["added_tokens"]
        self._suffix = model["end_of_word_suffix"]
        if not self._suffix or described["decoder"] or any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in special):
            raise ValueError(f"{path} is not a plain vocabulary with word ends")
        tokenizer = Tokenizer.from_file(path)
        self._normalize, self._split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        vocabulary = model["vocab"]
        self._merger = PairMerger(vocabulary, [tuple(m) for m in model["merges"]])
        single = {ord(t): i for t, i in vocabulary.items() if len(t) == 1}
        last = {ord(t[0]): i for t, i in vocabulary.items() if t[1:] == self._suffix}
        self._first_ids = np.full(max([*single, *last]) + 1, -1, np.int32)
        self._last_ids = self._first_ids.copy()
        self._first_ids[list(single)] = list(single.values())
        self._last_ids[list(last)] = list(last.values())
        self._special = {t["content"]: t["id"] for t in special}
        self._cut = re.compile("(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")") if special else None
        self._memo = WordMemo(self._encode_words, REMEMBERED)

    def _units(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The units that the file splits each text into, and how many each has."""
        units, counts = [], np.zeros(len(texts), np.int64)
        for start in range(0, len(texts), BLOCK):
            block = [self._normalize(t) for t in texts[start : start + BLOCK]]
            # A word that holds white space of its own, or none at all, makes a block's places doubtful.
            if all(block) and not any(" " in t for t in block):
                found = self._split(" ".join(block))
                ends = np.cumsum([len(t) + 1 for t in block])
                of = np.searchsorted(ends, [place[0] for _, place in found], side="right")
                counts[start : start + len(block)] = np.bincount(of, minlength=len(block))
                units += [u for u, _ in found]
            else:
                for k, text in enumerate(block):
                    found = self._split(text) if text else []
                    counts[start + k] = len(found)
                    units += [u for u, _ in found]
        return units, counts

    def _merge_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of units end to end, and how many each has; equal units are merged once."""
        index, distinct = words.distinct(pa.array(units, pa.large_string()))
        lengths = pc.utf8_length(distinct).to_numpy().astype(np.int64)
        letters = np.frombuffer("".join(distinct.to_pylist()).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(lengths)
        parts = self._first_ids[letters]
        parts[ends - 1] = self._last_ids[letters[ends - 1]]
        ids, counts = self._merger.merge(parts, lengths)
        return _taken(ids, np.concatenate([[0], np.cumsum(counts)]), index)

    def _encode_plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        units, units_of = self._units(texts)
        if not units:
            return np.zeros(0, np.int32), units_of
        ids, counts = self._merge_units(units)
        return ids, words.sums(counts, np.concatenate([[0], np.cumsum(units_of)]))

    def _encode_words(self, new: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = new.to_pylist()
        if not self._cut or not any(map(self._cut.search, texts)):
            return self._encode_plain(texts)
        pieces = [self._cut.split(t) for t in texts]
        flat = [p for split in pieces for p in split]
        ids, counts = self._encode_plain(["" if p in self._special else p for p in flat])
        parts = np.split(ids, np.cumsum(counts)[:-1])
        parts = [np.array([self._special[p]]) if p in self._special else part for p, part in zip(flat, parts, strict=True)]
        ends = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        return np.concatenate(parts), words.sums(np.array([len(p) for p in parts]), ends)

    def encode(self, column: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text starts (and the last ends)."""
        starts, found = words.split(column)
        index, distinct = words.distinct(found)
        place = self._memo.positions(distinct)[index]  # also fills the memo that is read below
        ids, counts = _taken(self._memo.ids, self._memo.starts, place)
        return ids, np.concatenate([[0], np.cumsum(counts)])[starts]


def _taken(ids: np.ndarray, starts: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs at ``place`` of runs that stand end to end, and the length of each."""
    counts = np.diff(starts)[place]
    before = np.cumsum(counts) - counts
    return ids[np.repeat(starts[place] - before, counts) + np.arange(counts.sum())], counts


@lru_cache(maxsize=2)
def _codec(path: str) -> BytePairCodec:
    """The codec of a file, kept with its words for all tasks of a Python worker."""
    return BytePairCodec(path)


@lru_cache(maxsize=2)
def _token_texts(path: str) -> TokenTexts:
    with open(path, encoding="utf-8") as file:
        return TokenTexts(json.load(file))


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``, by the vocabulary file at ``path``.

    Every executor must reach the file. A null or empty text has no ids, repeated documents
    give repeated rows, and other columns are ignored. Nothing is shuffled.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(path)
        for batch in words.slices(batches, "text"):
            ids, starts = codec.encode(words.texts(batch.column("text")))
            lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids, text`` for rows of ``doc_id, ids``: the tokens joined by spaces.

    Null ids give the empty text; ids that the vocabulary lacks are left out.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _token_texts(path)
        for whole in batches:
            sizes = pc.fill_null(pc.list_value_length(whole.column("ids")), 0).to_numpy()
            for batch in words.cut(whole, sizes, DECODED_IDS):
                lists = batch.column("ids")
                starts = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())])
                text = tokens.decode(pc.fill_null(lists.flatten(), -1).to_numpy(), starts)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, text], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def document_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every stored document's ids and of the text that they decode to."""
    path = tokenizer_file("word_bpe_49k.json")
    decoded = decode_documents(encode_documents(spark.read.parquet(f"{root}/documents.parquet"), path), path)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
