"""Toxic documents by a small convolutional network over words.

A word's vector is the sum of hashed vectors of the word and of its beginnings, so that a
new ending of a known insult still counts. Filters of several widths slide over the words,
each keeps its strongest answer in the text, and a logistic layer weighs them. Every labelled
document is learnt from: tasks fit copies of the network on shards of the documents, and after
each pass their changes are averaged. Texts are scored in parallel, whole.
"""

import zlib
from collections import Counter
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.llm import words
from fleetmetrics.llm.labelled import held_out, one_label_each

FOLDS, HELD_OUT = 4, 2
CUT = 0.3

#: Labelled documents that one task learns from.
SHARD = 1 << 14
#: Words that a task holds at once to mix their documents.
HELD_WORDS = 3 << 19

BITS = 15
BUCKETS = 1 << BITS
BEGINNINGS = (3, 5, 7)
SIZE = 24
WIDTHS = (1, 2, 3)
FILTERS = 24
#: Fitting passes over the documents until it has seen so many, within these limits.
SHOWN = 40_000
PASSES = (2, 8)
#: Toxic documents of a rare language are shown up to so many times as often as others.
REPEATS = 6
#: Thresholds are set on scores of networks that did not see the document, each fitted without
#: one of so many parts of the documents: the first number for one shard, else the second.
CALIBRATION = (5, 2)
#: Scores are counted in so many equal steps to set thresholds.
STEPS = 2000
#: Fitting takes steps over so many documents.
BATCH = 32
#: Filters slide over about so many words at once when texts are scored.
SLID_WORDS = 1 << 16
#: Labelled documents are marked in so many 64-bit numbers, whatever their number.
MARKS = 1 << 18
#: With so many documents of its rarer class, a language's own threshold counts half.
SHARED_WEIGHT = 20


def _parts(distinct: pa.LargeStringArray) -> np.ndarray:
    """Bucket of each word and of its beginnings, one row per word and a last row of padding."""
    columns = [distinct, *(pc.utf8_slice_codeunits(distinct, 0, n) for n in BEGINNINGS)]
    out = np.zeros((len(distinct) + 1, len(columns)), np.int64)
    for k, column in enumerate(columns):
        salt = k + 1
        hashed = (zlib.crc32(w, salt) for w in column.cast(pa.large_binary()).to_pylist())
        out[:-1, k] = np.fromiter(hashed, np.int64, len(distinct)) % (BUCKETS - 1) + 1
    return out


@dataclass
class Words:
    """Texts as positions of their words among the distinct words, padded behind each text."""

    parts: np.ndarray
    index: np.ndarray
    bounds: np.ndarray  # first and one past the last window of each text, in turn

    @classmethod
    def of(cls, column: pa.LargeStringArray) -> "Words":
        starts, flat = words.split(words.translate(column, words.LOWER_ALPHANUMERIC))
        index, distinct = words.distinct(flat)
        return cls._padded(_parts(distinct), index, starts)

    @classmethod
    def unpacked(cls, texts: list[np.ndarray]) -> "Words":
        """The words of texts that ``_packed`` has turned into numbers."""
        distinct, index = np.unique(np.concatenate(texts), return_inverse=True)
        parts = np.append(distinct, 0)[:, None] >> _SHIFTS & (BUCKETS - 1)
        return cls._padded(parts, index, np.concatenate([[0], np.cumsum([len(t) for t in texts])]))

    @classmethod
    def _padded(cls, parts: np.ndarray, index: np.ndarray, starts: np.ndarray) -> "Words":
        pad = max(WIDTHS)
        index = np.insert(index.astype(np.int64), np.repeat(starts[1:], pad), len(parts) - 1)
        first = starts[:-1] + pad * np.arange(len(starts) - 1)
        bounds = np.stack([first, first + np.diff(starts) + 1], axis=1).ravel()
        return cls(parts, index, bounds)


#: Where the buckets of a word and of its beginnings stand in one number.
_SHIFTS = BITS * np.arange(1 + len(BEGINNINGS))


def _packed(column: pa.LargeStringArray) -> list[bytes]:
    """Each text's words as 64-bit numbers that hold their buckets."""
    starts, flat = words.split(words.translate(column, words.LOWER_ALPHANUMERIC))
    index, distinct = words.distinct(flat)
    numbers = (_parts(distinct) << _SHIFTS).sum(axis=1)[index]
    return [numbers[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]


def _slid(steps: list[np.ndarray], index: np.ndarray) -> np.ndarray:
    """A filter's answer to every window, from the answers of its steps to each distinct word."""
    count = len(index) - max(WIDTHS) + 1
    return sum(step.take(index[j : j + count], axis=0) for j, step in enumerate(steps))


class Network:
    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        self.vectors = random.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
        self.vectors[0] = 0
        self.filters = [random.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.biases = [np.zeros(FILTERS, np.float32) for _ in WIDTHS]
        self.out = random.normal(0, 0.1, len(WIDTHS) * FILTERS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def _of_words(self, parts: np.ndarray) -> np.ndarray:
        return sum(self.vectors.take(part, axis=0) for part in parts.T)

    def logits(self, texts: Words) -> np.ndarray:
        vectors = self._of_words(texts.parts)
        firsts = texts.bounds[::2]
        cuts = np.unique([*np.searchsorted(firsts, np.arange(0, len(texts.index), SLID_WORDS)), len(firsts)])
        pooled = np.empty((len(firsts), len(self.out)), np.float32)
        # The answers to all distinct words are what takes memory, so one width is worked on at a time.
        for k, filters in enumerate(self.filters):
            answers = [vectors @ f for f in filters]
            for a, b in pairwise(cuts):
                index = texts.index[firsts[a] : firsts[b] if b < len(firsts) else None]
                # The last text's windows end with the array.
                bounds = texts.bounds[2 * a : 2 * b - 1] - firsts[a]
                pooled[a:b, k * FILTERS : (k + 1) * FILTERS] = np.maximum.reduceat(_slid(answers, index), bounds)[::2] + self.biases[k]
        return np.concatenate([np.maximum(pooled[a:b], 0) @ self.out + self.bias for a, b in pairwise(cuts)])

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.vectors, *self.filters, *self.biases, self.out, self.bias]

    def fit(self, batches: Iterator[tuple[Words, np.ndarray]], squares: list[np.ndarray]) -> None:
        """One pass of Adagrad, whose sums of squares are kept in ``squares``.

        Only the winning windows carry a gradient.
        """
        held = {id(p): square for p, square in zip(self.parameters, squares, strict=True)}

        def step(parameter, gradient, rate=0.05, at=slice(None)):
            square = held[id(parameter)]
            square[at] += gradient**2
            parameter[at] -= rate * gradient / np.sqrt(square[at])

        for batch, wanted in batches:
            vectors = self._of_words(batch.parts)
            best, pooled = [], []
            for k in range(len(WIDTHS)):
                answers = _slid([vectors @ f for f in self.filters[k]], batch.index)
                spans = zip(batch.bounds[::2], batch.bounds[1::2], strict=True)
                best.append(np.stack([a + answers[a:b].argmax(axis=0) for a, b in spans]))
                pooled.append(answers[best[-1], np.arange(FILTERS)] + self.biases[k])
            hidden = np.concatenate(pooled, axis=1)
            active = np.maximum(hidden, 0)
            error = (1 / (1 + np.exp(-(active @ self.out + self.bias))) - wanted).astype(np.float32) / len(wanted)
            back = error[:, None] * self.out * (hidden > 0)
            step(self.out, active.T @ error + 1e-4 * self.out)
            step(self.bias, error.sum(keepdims=True))
            touched, changes = [], []
            for k, width in enumerate(WIDTHS):
                mine = back[:, k * FILTERS : (k + 1) * FILTERS]
                gradient = np.zeros_like(self.filters[k])
                for j in range(width):
                    word = batch.index[best[k] + j]
                    gradient[j] = np.einsum("df,dfs->sf", mine, vectors[word])
                    touched.append(batch.parts[word].reshape(-1, batch.parts.shape[1]))
                    changes.append((mine[:, :, None] * self.filters[k][j].T).reshape(-1, SIZE))
                step(self.filters[k], gradient)
                step(self.biases[k], mine.sum(axis=0))
            rows, at = np.unique(np.concatenate(touched), return_inverse=True)
            total = np.zeros((len(rows), SIZE), np.float32)
            change = np.concatenate(changes)
            for part in at.reshape(len(change), -1).T:
                np.add.at(total, part, change)
            total[rows == 0] = 0
            step(self.vectors, total, at=rows)


@dataclass
class Model:
    network: Network
    shift: float
    thresholds: dict[str, float]
    threshold: float

    def scores(self, column: pa.LargeStringArray) -> np.ndarray:
        return self.of_words(Words.of(column))

    def of_words(self, texts: Words) -> np.ndarray:
        logits = self.network.logits(texts).astype(float) + self.shift
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _best_cut(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> float:
    """The cut with the fewest mistakes, in the middle of the widest such gap."""
    order = np.sort(np.unique(np.concatenate([[0.0, 1.0], scores])))
    cuts = (order[1:] + order[:-1]) / 2
    wrong = np.array([counts[(scores >= c) != labels].sum() for c in cuts])
    widths = np.where(wrong == wrong.min(), np.diff(order), -1)
    return float(cuts[widths.argmax()])


def _language_cuts(
    scores: np.ndarray, labels: np.ndarray, langs: np.ndarray, shared: float, counts: np.ndarray | None = None
) -> dict[str, float]:
    """Each language's best cut, drawn towards the shared one the fewer examples it has.

    ``counts`` says how many documents each score stands for, one if not given.
    """
    counts = np.ones(len(scores), np.int64) if counts is None else counts
    cuts = {}
    for lang in set(langs):
        mine = langs == lang
        known = min(counts[mine & labels].sum(), counts[mine & ~labels].sum())
        own = _best_cut(scores[mine], labels[mine], counts[mine])
        cuts[lang] = float((known * own + SHARED_WEIGHT * shared) / (known + SHARED_WEIGHT))
    return cuts


def _repeats(counts: dict[tuple[str, int], int]) -> dict[tuple[str, int], int]:
    """How often fitting shows a document of a language and label, so that insults of rare languages are learnt too."""
    most = max(n for (_, toxic), n in counts.items() if toxic)
    return {key: min(REPEATS, most // n) if key[1] else 1 for key, n in counts.items()}


#: A labelled document: language, label, part for calibration, packed words.
Row = tuple[str, int, int, bytes]


def _behind_labels(packed: DataFrame, known: DataFrame, shards: int, parts: int) -> DataFrame:
    """Mixed documents in shards, each right behind a row with its label, and their part for calibration.

    A join would do the same, but a task keeps its tables until it ends, one for each shuffle
    partition that it reads.
    """
    mixed = F.xxhash64("doc_id", F.lit(3))
    return (
        packed.unionByName(known, allowMissingColumns=True).repartition(shards, "doc_id").coalesce(shards)
        .sortWithinPartitions(mixed, "doc_id", F.col("_label").desc_nulls_last(), "words")
        .select("doc_id", "lang", F.col("_label").cast("int"), F.pmod(mixed, F.lit(parts)).cast("int"), "words")
    )


def _with_labels(rows: Iterator[tuple[int, str | None, int | None, int, bytes | None]]) -> Iterator[Row]:
    """Documents with the label that stands right before those of its id; others are left out."""
    labelled, label = None, 0
    for doc_id, lang, found, part, packed in rows:
        if found is not None:
            labelled, label = doc_id, found
        elif doc_id is not None and doc_id == labelled:
            yield lang, label, part, bytes(packed)


def _groups(rows: Iterator[Row]) -> Iterator[list[Row]]:
    """Rows in turn, as many at once as have ``HELD_WORDS`` words together."""
    group, size = [], 0
    for row in rows:
        group.append(row)
        size += len(row[3]) // 8
        if size >= HELD_WORDS:
            yield group
            group, size = [], 0
    if group:
        yield group
    words.give_back()


def _batches(rows: Iterator[Row], repeats: dict[tuple[str, int], int], passes: int, seed: int) -> Iterator[tuple[Words, np.ndarray]]:
    """Mixed batches of all rows; those held at once are passed over ``passes`` times."""
    random = np.random.default_rng(seed)
    for group in _groups(rows):
        order = random.permutation(np.repeat(np.arange(len(group)), [repeats[row[:2]] for row in group]))
        batches = np.split(order, range(BATCH, len(order), BATCH))
        for _ in range(passes):
            for some in (batches[n] for n in random.permutation(len(batches))):
                yield Words.unpacked([np.frombuffer(group[n][3], np.int64) for n in some]), np.array([group[n][1] for n in some], np.float32)


def _learn(
    rows: Iterator[Row], key: int, state: tuple[Network, list[np.ndarray]], repeats: dict, passes: int, seed: int
) -> Iterator[tuple[int, list]]:
    """What a shard's documents, without the part ``key``, change in a network."""
    network, squares = deepcopy(state)
    network.fit(_batches((row for row in rows if row[2] != key), repeats, passes, seed), squares)
    changes = [new - old for new, old in zip([*network.parameters, *squares], [*state[0].parameters, *state[1]], strict=True)]
    yield key, [*changes, changes[0].any(axis=1).astype(np.float32), float(changes[-1].any())]


def _learnt(stored: RDD, states: list[tuple[Network, list[np.ndarray]]], repeats: dict, passes: int, seed: int) -> RDD:
    """What each shard of ``stored`` changes in each network, by the network's place.

    Shards are listed once per network before any Python sees them: a task then needs one worker,
    where joining the results of several steps would take a second one to add them up.
    """
    shards, context = stored.getNumPartitions(), stored.context
    held = [context.broadcast(state) for state in states]  # a task loads only its own

    def learn(number: int, rows: Iterator[tuple]) -> Iterator[tuple[int, list]]:
        key = number // shards
        return _learn(_with_labels(rows), key, held[key].value, repeats, passes, seed)

    return context.union([stored] * len(states)).mapPartitionsWithIndex(learn)


def _apply(state: tuple[Network, list[np.ndarray]], changes: list) -> None:
    """Add the mean change of the shards; a word's vector takes the mean of those that met it."""
    *changes, met, shards = changes
    for old, change in zip([*state[0].parameters, *state[1]], changes, strict=True):
        old += change / (np.maximum(met, 1)[:, None] if len(old) == BUCKETS else max(shards, 1))


def _count_scores(rows: Iterator[Row], models: list[Model]) -> Iterator[tuple[tuple[str, int, int], int]]:
    """How many documents have which language, label and step of the score by their part's model."""
    counts = Counter()
    for group in _groups(rows):
        for part, model in enumerate(models):
            mine = [row for row in group if row[2] == part]
            for some in (mine[n : n + BATCH] for n in range(0, len(mine), BATCH)):
                scores = model.of_words(Words.unpacked([np.frombuffer(row[3], np.int64) for row in some]))
                steps = np.minimum(scores * STEPS, STEPS - 1).astype(int).tolist()
                counts.update((row[0], row[1], step) for row, step in zip(some, steps, strict=True))
    yield from counts.items()


def _probably_labelled(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``docs`` without most rows that ``known`` lacks, so that their texts need no shuffle.

    Ids are marked by a bit of their hash. The marks are small enough to broadcast however many
    labels there are; the more there are, the more unlabelled rows stay.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(64 * MARKS))
    place, mask = F.shiftright(bit, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    marks = known.groupBy(place.alias("_place")).agg(F.bit_or(mask).alias("_marks"))
    return docs.join(F.broadcast(marks), (place == F.col("_place")) & (F.col("_marks").bitwiseAND(mask) != 0), "left_semi")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on every labelled document outside the held-out fold.

    Every document also helps to set the thresholds, by the score of a network fitted without
    it. Languages only decide how often fitting shows a document, and each has its own
    threshold, drawn towards the shared one where examples are few. Without labels of both
    classes every score is the share of toxic labels. The driver gets networks and counts only.
    """
    known = one_label_each(labels, "toxic", FOLDS, HELD_OUT)
    labelled, share = known.agg(F.count("*"), F.avg("_label")).first()
    shards = -(-labelled // SHARD)
    parts = CALIBRATION[shards > 1]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            packed = pa.array(_packed(words.texts(batch.column("text"))), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), packed], ["doc_id", "lang", "words"])

    def constant(share: float) -> Model:
        network = Network()
        network.out[:] = 0
        return Model(network, float(np.log((share + 1e-6) / (1 - share + 1e-6))), {}, CUT)

    if share in (None, 0.0, 1.0):
        return constant(share or 0.0)
    found = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang")).filter(~held_out(F.col("doc_id"), FOLDS, HELD_OUT))
    packed = _probably_labelled(found, known).mapInArrow(pack, "doc_id long, lang string, words binary")
    # The only shuffle of the documents. Its rows stay on disk while this is referred to, so each
    # pass only reads them. Every task sends a network back: there are never more than shards.
    stored = _behind_labels(packed, known, shards, parts).rdd
    rows = stored.mapPartitions(_with_labels)
    counts = rows.map(lambda row: (row[:2], 1)).reduceByKey(add, shards).collectAsMap()
    if len({label for _, label in counts}) < 2:
        return constant(share)
    repeats = _repeats(counts)
    # The documents shown hold both classes more evenly than the labels do.
    seen = np.average([label for _, label in counts], weights=[n * repeats[key] for key, n in counts.items()])
    shift = float(np.log(share / (1 - share)) - np.log(seen / (1 - seen)))

    # One network for each part, fitted without it, and a last one that misses nothing.
    states = []
    for _ in range(parts + 1):
        network = Network()
        states.append((network, [np.full_like(p, 1e-3) for p in network.parameters]))
    passes = min(max(PASSES[0], -(-SHOWN // sum(counts.values()))), PASSES[1])
    # Several shards share what they learnt after each pass; a single one has nobody to ask.
    turns, passes = (passes, 1) if shards > 1 else (1, passes)
    for turn in range(turns):
        learnt = _learnt(stored, states, repeats, passes, turn)
        changes = learnt.reduceByKey(lambda a, b: [x + y for x, y in zip(a, b, strict=True)], len(states))
        for key, change in changes.toLocalIterator():
            _apply(states[key], change)
    *others, model = [Model(network, shift, {}, CUT) for network, _ in states]
    steps = rows.mapPartitions(partial(_count_scores, models=others)).reduceByKey(add, shards).collect()
    langs, toxic, step = (np.array(x) for x in zip(*(key for key, _ in sorted(steps)), strict=True))
    scores, toxic, count = (step + 0.5) / STEPS, toxic > 0, np.array([n for _, n in sorted(steps)])
    model.threshold = _best_cut(scores, toxic, count)
    model.thresholds = {str(lang): cut for lang, cut in _language_cuts(scores, toxic, langs, model.threshold, count).items()}
    return model


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, toxic`` per row; the language only selects the threshold of ``toxic``.

    Null and empty texts have no words and get the network's answer to padding.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            scores = model.scores(words.texts(batch.column("text")))
            cuts = np.array([model.thresholds.get(x or "", model.threshold) for x in batch.column("lang").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array(scores >= cuts)], ["doc_id", "score", "toxic"])

    return docs.select("doc_id", "text", "lang").mapInArrow(score, "doc_id long, score double, toxic boolean")


def drop_toxic_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without the rows that score at or above their language's threshold.

    Null and empty texts are judged as ``score_toxicity`` does, repeated rows alike; all
    columns are kept as they are.
    """
    names = docs.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            scores = model.scores(words.texts(batch.column("text")))
            cuts = np.array([model.thresholds.get(x or "", model.threshold) for x in batch.column("lang").to_pylist()])
            yield batch.filter(pa.array(scores < cuts))

    return docs.select(*names).mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every stored document, and whether fitting could have seen it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= CUT).cast("int").alias("predicted"), "toxic",
    )
