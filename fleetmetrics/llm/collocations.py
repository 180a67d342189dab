"""Phrases whose words stand together more often than their parts suggest.

Every word begins a suffix of its piece of text, of up to ``LONGEST`` words. Suffixes that share
leading words are brought together, and multikey quicksort divides them: by their first word
into smaller, equal and greater ones, the equal ones by their next word, and so on. The
suffixes in an equal part are the occurrences of a phrase. Parts too small to hold a frequent
phrase are abandoned unsorted.

Before that, one pass counts words. It saves most of the work, as no suffix needs to reach
beyond a rare word, and it finds leading words so common that their suffixes must be dealt
out by further words to fit a task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmetrics.llm import words
from fleetmetrics.sources.workdir import run_folder

LONGEST = 4
LEAST = 30
#: A phrase goes if a longer one holds at least this per cent of its occurrences.
ABSORBED = 80
MOST = 2000
SCALE = 2_000_000

#: Suffixes that one task sorts, about.
TASK_ROWS = 1 << 20
#: Values to deal suffixes by, for each task: enough to fill the tasks evenly.
ROUTES = 16
#: Leading words are told apart by so many hashes when common ones are looked for.
HEADS = 1 << 16
#: Bits of the filter that lets frequent words pass, in chunks of Spark's bitmap functions.
CHUNK_BITS = 1 << 15
FILTER_BITS = 1 << 25

_SPACE, _END = 32, 10
_MIX = np.uint64(0x9E3779B97F4A7C15)

# Lower case; tabs are spaces, and what ends a piece is a line feed.
_TABLE = words.LOWER.copy()
_TABLE[9] = _SPACE
_TABLE[[*b".,;:!?", *range(10, 14)]] = _END


class _Words:
    """The words of a batch of texts, in order, and what each stands in."""

    def __init__(self, batch: pa.RecordBatch):
        ended = pc.binary_join_element_wise(words.texts(batch.column("text")), pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
        text = words.translate(ended, _TABLE)
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
        inside = (data != _SPACE) & (data != _END)
        edges = np.diff(inside.astype(np.int8), prepend=0, append=0)
        starts, ends = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
        self.index, self.distinct = words.distinct(found)
        self.piece = np.cumsum(data == _END)[starts]
        langs = pc.fill_null(batch.column("lang").cast(pa.string()), "und").dictionary_encode()
        of_text = np.searchsorted(np.cumsum(words.lengths(text)), starts, side="right")
        self.lang, self.langs = langs.indices.to_numpy()[of_text], langs.dictionary

    def __len__(self) -> int:
        return len(self.index)

    def codes(self) -> np.ndarray:
        """A hash of each word's language and text."""
        of_word = np.fromiter(map(xxhash.xxh64_intdigest, self.distinct.to_pylist()), np.uint64, len(self.distinct))
        of_lang = np.fromiter(map(xxhash.xxh64_intdigest, self.langs.to_pylist()), np.uint64, len(self.langs))
        return of_word[self.index] ^ (of_lang[self.lang] * _MIX)

    def follows(self, ahead: int) -> np.ndarray:
        """Whether the word ``ahead`` places on stands in the same piece."""
        out = np.zeros(len(self), bool)
        out[: max(0, len(self) - ahead)] = self.piece[ahead:] == self.piece[: max(0, len(self) - ahead)]
        return out


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    """Values ``by`` places on, zero beyond the end."""
    return np.concatenate([values[by:], np.zeros(min(by, len(values)), values.dtype)])


def _heads(codes: np.ndarray) -> list[np.ndarray]:
    """Hashes of the first one, two, ... words of the suffix at each word."""
    heads = [codes]
    for k in range(1, LONGEST):
        heads.append((heads[-1] ^ (heads[-1] >> np.uint64(29))) * _MIX + _ahead(codes, k))
    return heads


def tally_words(docs: DataFrame) -> DataFrame:
    """Partial counts: ``lang, word, code, n`` of words, and ``head, n`` of leading words.

    ``head`` is a hash of the first two or three words of a suffix, below ``HEADS`` for two.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "word", "code", "head", "n"]
        heads = np.zeros((2, HEADS), np.int64)
        for batch in words.slices(batches, "text"):
            found = _Words(batch)
            codes = found.codes()
            for k, head in enumerate(_heads(codes)[1:3]):
                chosen = found.follows(k + 1)
                heads[k] += np.bincount((head[chosen] >> np.uint64(48)).astype(np.int64) % HEADS, minlength=HEADS)
            kinds, first, counts = np.unique(found.lang * np.int64(len(found.distinct)) + found.index, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([
                found.langs.take(pa.array(found.lang[first])), found.distinct.take(pa.array(found.index[first])).cast(pa.string()),
                pa.array(codes[first].view(np.int64)), pa.nulls(len(kinds), pa.int32()), pa.array(counts),
            ], names)
        used = np.flatnonzero(heads)
        nothing = [pa.nulls(len(used), t) for t in (pa.string(), pa.string(), pa.int64())]
        yield pa.RecordBatch.from_arrays([*nothing, pa.array(used.astype(np.int32)), pa.array(heads.ravel()[used])], names)

    return docs.select("lang", "text").mapInArrow(tally, "lang string, word string, code long, head int, n long")


def _filter_of(frequent: DataFrame) -> np.ndarray:
    """One bit for each hash that a frequent word has; a few rare words pass as well."""
    bit = F.pmod("code", F.lit(FILTER_BITS))
    chunks = frequent.groupBy(F.floor(bit / CHUNK_BITS).cast("int").alias("chunk")).agg(
        F.bitmap_construct_agg(F.pmod(bit, F.lit(CHUNK_BITS))).alias("bits")
    )
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for chunk, bits in chunks.collect():  # at most FILTER_BITS / CHUNK_BITS rows
        out[chunk * CHUNK_BITS // 8 :][: len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def suffixes(docs: DataFrame, passing: np.ndarray, common: set[int], routes: int) -> DataFrame:
    """``lang, suffix, whole_from, route, n``: the suffixes to sort, counted within batches.

    They end before the first word that is not ``passing``. ``route``, below ``routes``, is a
    hash of the leading words that bring a suffix together with others: two, or more where
    these are ``common``. Suffixes that start alike leave a batch together, which packs well.
    Phrases of at least ``whole_from`` words are then complete where they are. The shorter ones
    of a suffix dealt out further come as rows of their own.
    """
    is_common = np.zeros(2 * HEADS, bool)
    is_common[list(common)] = True

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            found = _Words(batch)
            codes = found.codes()
            bit = codes.view(np.int64) % FILTER_BITS
            passes = (passing[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
            size = passes.astype(np.int8)
            for k in range(1, LONGEST):
                size += (size == k) & found.follows(k) & _ahead(passes, k)
            heads = _heads(codes)
            whole_from = np.full(len(found), 2, np.int8)
            for k in (2, 3):
                bucket = (heads[k - 1] >> np.uint64(48)).astype(np.int64) % HEADS + (k - 2) * HEADS
                whole_from += (whole_from == k) & (size > k) & is_common[bucket]
            rows, lengths, froms = [], [], []
            for k in (2, 3, 4):
                own, shorter = np.flatnonzero((whole_from == k) & (size > 1)), np.flatnonzero(whole_from > k)
                rows += [own, shorter]
                lengths += [size[own], np.full(len(shorter), k, np.int8)]
                froms.append(np.full(len(own) + len(shorter), k, np.int8))
            row, length, start = map(np.concatenate, (rows, lengths, froms))
            parts = [
                found.distinct.take(pa.array(_ahead(found.index, k)[row], mask=length <= k)) for k in range(LONGEST)
            ]
            text = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()), null_handling="skip")
            route = np.choose(start - 2, [h[row] for h in heads[1:]]).view(np.int64)
            table = pa.table({"lang": found.lang[row], "suffix": text, "whole_from": start.astype(np.int32), "route": route})
            counted = table.group_by(["lang", "suffix", "whole_from", "route"], use_threads=False).aggregate([([], "count_all")])
            counted = counted.take(np.argsort(counted["route"].to_numpy())).combine_chunks()
            for part in counted.to_batches():
                yield pa.RecordBatch.from_arrays([
                    found.langs.take(part.column("lang")), part.column("suffix").cast(pa.string()), part.column("whole_from"),
                    pa.array((part.column("route").to_numpy().view(np.uint64) % np.uint64(routes)).astype(np.int32)), part.column("count_all"),
                ], ["lang", "suffix", "whole_from", "route", "n"])

    return docs.select("lang", "text").mapInArrow(cut, "lang string, suffix string, whole_from int, route int, n long")


def frequent_prefixes(keys: list[np.ndarray], counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey quicksort that keeps only large parts: ``row, length, count`` of each prefix.

    ``keys`` has one array for each place, zero behind the end of a row. A prefix occurs as
    often as the ``counts`` of the rows that share it say; ``row`` is one of them.
    """
    waiting = [(np.arange(len(counts)), 0)]
    while waiting:
        rows, place = waiting.pop()
        if not len(rows):
            continue
        key = keys[place][rows]
        pivot = key[len(key) // 2]
        for side in (key < pivot, key > pivot):
            part = rows[side]
            if len(part) and counts[part].sum() >= least:
                waiting.append((part, place))
        if pivot == 0:
            continue
        equal = rows[key == pivot]
        total = int(counts[equal].sum())
        if total >= least:
            yield int(equal[0]), place + 1, total
            if place + 1 < len(keys):
                waiting.append((equal, place + 1))


def count_phrases(routed: DataFrame, tasks: int, least: int = LEAST) -> DataFrame:
    """``lang, phrase, size, f`` of all phrases of two and more words with ``f >= least``."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        del held
        parts = pc.split_pattern(table.column("suffix").combine_chunks(), " ")
        offsets = parts.offsets.to_numpy()
        index, distinct = words.distinct(parts.values)
        langs = table.column("lang").combine_chunks().dictionary_encode()
        counts, whole_from = table.column("n").to_numpy(), table.column("whole_from").to_numpy()
        sizes = np.diff(offsets)
        keys = [langs.indices.to_numpy() + 1]
        for k in range(LONGEST):
            place = np.minimum(offsets[:-1] + k, max(len(index) - 1, 0))
            keys.append(np.where(sizes > k, index[place] + 1, 0))
        out: list[tuple] = []
        for start in range(2, LONGEST + 1):
            rows = np.flatnonzero(whole_from == start)
            for row, length, count in frequent_prefixes([k[rows] for k in keys], counts[rows], least):
                if length > start:  # the language is the first key
                    row = rows[row]
                    phrase = distinct.take(pa.array(index[offsets[row] : offsets[row] + length - 1])).to_pylist()
                    out.append((langs.dictionary[int(keys[0][row]) - 1].as_py(), " ".join(phrase), length - 1, count))
        columns = zip(*out, strict=True) if out else [()] * 4
        types = [pa.string(), pa.string(), pa.int32(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["lang", "phrase", "size", "f"])

    dealt = routed.repartition(tasks, "route").select("lang", "suffix", "whole_from", "n")
    return dealt.mapInArrow(sort, "lang string, phrase string, size int, f long")


def _part(first: Column, size: Column) -> Column:
    """Some consecutive words of the phrase."""
    return F.array_join(F.slice("words", first, size), " ")


def score_phrases(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of the phrases that no longer one absorbs.

    ``phrases`` has single words too. A phrase scores ``SCALE * a / (l + r)``, rounded down,
    where ``l`` and ``r`` count the two parts of the cut with the lowest score.
    """
    counts = phrases.select("lang", F.col("phrase").alias("_part"), F.col("f").alias("_f"))
    longer = phrases.filter("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    left = counts.withColumnsRenamed({"_part": "_left", "_f": "l"})
    right = counts.withColumnsRenamed({"_part": "_right", "_f": "r"})
    cut = cuts.withColumn("_left", _part(F.lit(1), F.col("k"))).withColumn("_right", _part(F.col("k") + 1, F.col("size") - F.col("k")))
    exact = F.expr(f"cast({SCALE} * cast(f AS decimal(20,0)) div (l + r) AS long)")
    scored = cut.join(left, ["lang", "_left"]).join(right, ["lang", "_right"]).withColumn("score", exact)
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", F.col("f").alias("a"))).alias("_"))

    places = F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), i -> struct(i, n))))")
    inner = longer.filter("size > 2").withColumn("_at", F.explode(places)).select(
        "lang", _part(F.col("_at.i"), F.col("_at.n")).alias("phrase"), "f"
    )
    held = inner.groupBy("lang", "phrase").agg(F.max("f").alias("_held"))
    kept = lowest.select("lang", "phrase", "_.*").join(held, ["lang", "phrase"], "left").filter(
        F.coalesce(100 * F.col("_held") < ABSORBED * F.col("a"), F.lit(True))
    )
    return kept.select("lang", "phrase", "a", "l", "r", "score")


def find_collocations(docs: DataFrame, least: int = LEAST, most: int = MOST) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Letters A to Z count in lower case, and punctuation and line ends part phrases. ``a``
    counts the phrase, ``n`` all words of the language. A null language is ``und``; null and
    empty texts hold no words; repeated documents count each time; other columns are ignored.
    Equal scores rank by ``a`` and then by the phrase. An empty table gives no rows.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "phrases")
    tally_words(docs).groupBy("lang", "word", "code", "head").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/tallies")
    tallies = spark.read.parquet(f"{folder}/tallies")
    counted = tallies.filter("word IS NOT NULL")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    tasks = 1 + (totals.agg(F.sum("n")).first()[0] or 0) // TASK_ROWS
    frequent = counted.filter(F.col("n") >= least)
    # No more heads than tasks can be this common, but for those that share a hash.
    common = {r.head for r in tallies.filter((F.col("head").isNotNull()) & (F.col("n") > TASK_ROWS)).select("head").collect()}
    routed = suffixes(docs, _filter_of(frequent), common, min(ROUTES * tasks, 1 << 30))
    single = frequent.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), F.col("n").alias("f"))
    count_phrases(routed, tasks, least).unionByName(single).write.parquet(f"{folder}/counts")
    scored = score_phrases(spark.read.parquet(f"{folder}/counts"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of each language in the stored documents."""
    return find_collocations(spark.read.parquet(f"{root}/documents.parquet"))
