"""Training documents that contain items of a benchmark.

The test items form a BM25 index, and every passage of every document is a query against
it. Terms are pairs of neighbouring words: single words of a common language would make
every passage a candidate. An item's score is a share of what its own text would score, so
one threshold fits all items. A passage first meets a bound that needs no index: the sum of the most each of its
terms can add. The rest search the index with block-max WAND, which skips items that
cannot reach the threshold and returns all others. A found item counts as contained when
the document also repeats the wording of its question and of its answer.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.llm import words

K1, B = 1.2, 0.75
THRESHOLD = 0.5
SHINGLE = 5
OVERLAP = 0.8

#: Items are indexed in pieces of at most so many words; passages are twice as long and
#: start every so many words, so that each piece lies whole in one passage.
PIECE = 64
BLOCK = 64

#: An index goes to every task, so it holds at most so many characters of item text. More
#: items form more indexes, each of which meets all documents.
INDEX_CHARS = 4_000_000


def _split(column: pa.LargeStringArray) -> tuple[np.ndarray, pa.LargeStringArray]:
    return words.split(words.translate(pc.utf8_lower(column), words.LOWER_ALPHANUMERIC))


def _words(text: str) -> list[str]:
    return _split(words.texts(pa.array([text], pa.string())))[1].to_pylist()


def split_item(text: str) -> tuple[str, str]:
    """Question and answer of an item given as one text: the answer is the last sentence."""
    body = text.rstrip()
    cut = max((body.rfind(mark, 0, -1) + 1 for mark in (". ", "? ", "! ", ".\n", "?\n", "!\n", "\n")), default=0)
    return (body[:cut], body[cut:]) if body[:cut].strip() else (body, "")


def _shingles(tokens: list[str]) -> set[str]:
    """Runs of five words, or the whole text if it is shorter."""
    size = min(SHINGLE, len(tokens))
    return {" ".join(tokens[i : i + size]) for i in range(len(tokens) - size + 1)} if size else set()


class ItemIndex:
    """Impact-ordered bounds and item-ordered postings of benchmark items."""

    def __init__(self, items: list[tuple[int, str, str]]):
        """``items``: id, question and answer. Items without a word are never found."""
        self.items = items
        self.parts = [(_shingles(_words(q)), _shingles(_words(a))) for _, q, a in items]
        tokens = [_words(f"{q} {a}") for _, q, a in items]
        pieces = [(n, t[i : i + PIECE]) for n, t in enumerate(tokens) for i in range(0, len(t), PIECE)]
        self.item_of = [n for n, _ in pieces]
        # A single word forms no pair, so items of one word are looked up as they are.
        self.single = [(t[0], n) for n, t in enumerate(tokens) if len(t) == 1]
        known = sorted({w for t in tokens for w in t})
        number = {w: k for k, w in enumerate(known)}
        self.vocabulary = pa.array(known, pa.large_string())
        pieces = [(n, [number[a] * len(known) + number[b] for a, b in zip(p, p[1:], strict=False)]) for n, p in pieces]
        frequency = Counter(w for _, piece in pieces for w in set(piece))
        mean = sum(len(p) for _, p in pieces) / max(1, len(pieces))
        postings: dict[int, list[tuple[int, float]]] = {w: [] for w in sorted(frequency)}
        for k, (_, piece) in enumerate(pieces):
            norm = K1 * (1 - B + B * len(piece) / mean)
            rarity = {w: np.log(1 + (len(pieces) - frequency[w] + 0.5) / (frequency[w] + 0.5)) for w in piece}
            impact = {w: rarity[w] * n * (K1 + 1) / (n + norm) for w, n in Counter(piece).items()}
            whole = sum(impact.values())
            for w, i in impact.items():  # a piece of one word has no terms
                postings[w].append((k, i / whole))
        self.terms = np.array(list(postings), np.int64)
        self.pieces = [[k for k, _ in found] for found in postings.values()]
        self.impacts = [[i for _, i in found] for found in postings.values()]
        self.blocks = [[max(found[i : i + BLOCK]) for i in range(0, len(found), BLOCK)] for found in self.impacts]
        self.most = np.array([max(found) for found in self.blocks] + [0.0])

    def search(self, terms: list[int], threshold: float) -> dict[int, float]:
        """All pieces that score ``threshold`` or more for a set of terms, by block-max WAND."""
        found, cursors = {}, [[self.pieces[t][0], t, 0] for t in terms]
        while True:
            cursors.sort()
            bound, pivot = 0.0, None
            for n, (piece, term, _) in enumerate(cursors):
                bound += self.most[term]
                if bound >= threshold:
                    pivot = piece
                    break
            if pivot is None:
                return found
            while n + 1 < len(cursors) and cursors[n + 1][0] == pivot:
                n += 1
            near = cursors[: n + 1]
            bound, skip_to = 0.0, cursors[n + 1][0] if n + 1 < len(cursors) else len(self.item_of)
            for cursor in near:
                _, term, at = cursor
                at = cursor[2] = bisect_left(self.pieces[term], pivot, at)
                if at < len(self.pieces[term]):
                    block = at // BLOCK
                    bound += self.blocks[term][block]
                    skip_to = min(skip_to, self.pieces[term][min(len(self.pieces[term]), (block + 1) * BLOCK) - 1] + 1)
            if bound >= threshold:
                here = [(t, at) for _, t, at in near if at < len(self.pieces[t]) and self.pieces[t][at] == pivot]
                score = sum(self.impacts[t][at] for t, at in here)
                if score >= threshold:
                    found[pivot] = score
                skip_to = pivot + 1
            skip_to = max(skip_to, pivot + 1)
            for cursor in near:
                cursor[2] = bisect_left(self.pieces[cursor[1]], skip_to, cursor[2])
            cursors = [[self.pieces[t][at], t, at] for _, t, at in near if at < len(self.pieces[t])] + cursors[n + 1 :]

    def _terms_of(self, flat: pa.LargeStringArray) -> np.ndarray:
        """The term that starts at each word, or the number of terms if it is none of them."""
        out = np.full(len(flat), len(self.terms))
        known = pc.fill_null(pc.index_in(flat, value_set=self.vocabulary), -1).to_numpy().astype(np.int64)
        at = np.flatnonzero((known[:-1] >= 0) & (known[1:] >= 0))
        if len(at) and len(self.terms):
            pairs = known[at] * len(self.vocabulary) + known[at + 1]
            place = np.minimum(np.searchsorted(self.terms, pairs), len(self.terms) - 1)
            found = self.terms[place] == pairs
            out[at[found]] = place[found]
        return out

    def _single_matches(self, starts: np.ndarray, flat: pa.LargeStringArray) -> Iterator[tuple[int, int, float, float, float]]:
        """Texts that hold the word of an item of one word."""
        for word, item in self.single:
            at = np.flatnonzero(pc.equal(flat, pa.scalar(word, pa.large_string())).to_numpy(zero_copy_only=False))
            for text in np.unique(np.searchsorted(starts, at, side="right") - 1).tolist():
                yield text, item, 1.0, 1.0, 1.0

    def matches(self, column: pa.LargeStringArray) -> Iterator[tuple[int, int, float, float, float]]:
        """Text position, item position, score and overlaps of every contained item."""
        starts, flat = _split(column)
        terms = self._terms_of(flat)
        # Passages start at each multiple of PIECE words in a text; bounds add up per stretch of PIECE words.
        stretches = -(-np.diff(starts) // PIECE)
        text_of = np.repeat(np.arange(len(stretches)), stretches)
        number = np.arange(len(text_of)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        first = starts[text_of] + number * PIECE
        last = np.maximum(np.minimum(first + 2 * PIECE, starts[text_of + 1]) - 1, first)
        total = np.concatenate([[0.0], np.cumsum(self.most[terms])])
        # Sums of many small numbers differ in the last digits, hence the margin.
        hopeful = np.flatnonzero(total[last] - total[first] >= THRESHOLD - 1e-6)
        best: dict[tuple[int, int], float] = {}
        for p in hopeful:
            own = np.unique(terms[first[p] : last[p]])
            own = own[own < len(self.terms)]
            if self.most[own].sum() >= THRESHOLD - 1e-6:
                for piece, score in self.search(own.tolist(), THRESHOLD - 1e-9).items():
                    key = (int(text_of[p]), self.item_of[piece])
                    best[key] = max(score, best.get(key, 0.0))
        yield from self._single_matches(starts, flat)
        seen, shingles = None, set()
        for (text, item), score in sorted(best.items()):
            question, answer = self.parts[item]
            if text != seen:
                tokens = flat.slice(starts[text], starts[text + 1] - starts[text]).to_pylist()
                seen, shingles, joined = text, _shingles(tokens), f" {' '.join(tokens)} "
            overlaps = []
            for part in (question, answer):
                held = sum(s in shingles or f" {s} " in joined for s in part)
                overlaps.append(held / len(part) if part else 1.0)
            if min(overlaps) >= OVERLAP:
                yield text, item, min(score, 1.0), *overlaps


def item_indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over all items, each of at most ``INDEX_CHARS`` characters or one item.

    ``benchmark`` has ``item_id`` and either ``text`` or ``question`` and ``answer``. Items
    pass through the driver one index at a time; null texts count as empty.
    """
    parts = ["question", "answer"] if {"question", "answer"} <= set(benchmark.columns) else ["text"]
    held, chars = [], 0
    for row in benchmark.select("item_id", *(F.coalesce(p, F.lit("")).alias(p) for p in parts)).toLocalIterator():
        item = (row[0], *(row[1:] if len(parts) == 2 else split_item(row[1])))
        if held and chars + len(item[1]) + len(item[2]) > INDEX_CHARS:
            yield ItemIndex(held)
            held, chars = [], 0
        held.append(item)
        chars += len(item[1]) + len(item[2])
    if held:
        yield ItemIndex(held)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item it contains.

    ``doc_id, item_id, score, question_overlap, answer_overlap``. Case, punctuation and
    line breaks don't matter. Null and empty texts contain nothing; repeated documents or
    items give repeated rows. An item of one word is contained wherever that word stands, so
    leave such items out of ``benchmark`` if that is not wanted; one without any is never found.
    """
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in item_indexes(benchmark):

        def match(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in words.slices(batches, "text"):
                rows = list(index.matches(words.texts(batch.column("text"))))
                text, item, *values = zip(*rows, strict=True) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(text, pa.int64())), pa.array([index.items[i][0] for i in item], pa.int64()),
                     *(pa.array(v, pa.float64()) for v in values)],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
                )

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(match, schema))
    return found


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that contain an item of the benchmark (see ``find_leaks``).

    Null and empty texts stay, and so do repeated rows; all columns are kept as they are.
    """
    for index in item_indexes(benchmark):

        def keep(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in words.slices(batches, "text"):
                clean = np.ones(batch.num_rows, bool)
                clean[[text for text, *_ in index.matches(words.texts(batch.column("text")))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items in the stored documents."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
