"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where over half of a text's hashed shingles have it set, so
texts that share most shingles differ in few bits. Fingerprints within the radius link, and
linked documents form groups.

Two fingerprints that differ in at most ``r`` bits agree on at least one of ``r + 1`` bands
of bits. Only fingerprints that share a band are compared, bit-sliced: a machine word holds
one bit of 64 fingerprints, so a few bitwise operations advance 64 distances at once.
Bands that very many different fingerprints share take another exact way, whose work grows
in proportion to their number (see ``_by_shared_neighbour``).
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.llm import words
from fleetmetrics.llm.columns import put_back, set_apart
from fleetmetrics.operators.graph import connected_components
from fleetmetrics.sources.workdir import run_folder

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
BITS = 64

#: Up to so many different fingerprints of a shared band are compared with one another.
BUCKET_LIMIT = 1 << 14
#: Fingerprints that one bit-sliced comparison takes together, unless one bucket has more.
COMPARED_TOGETHER = 1 << 16

_BYTES = np.uint64(0x0101010101010101)


def _set_bits(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How often each of the 64 bits is set in the hashes of each text, a row per text."""
    # Eight counters of a byte each share a word, so runs of at most 255 hashes are added up first.
    runs = np.unique(np.concatenate([np.arange(0, len(hashes), 255), starts[:-1]]))
    runs = runs[runs < len(hashes)]
    text_of_run = np.searchsorted(starts, runs, side="right") - 1
    counts = np.zeros((len(starts) - 1, BITS), np.int64)
    for shift in range(8 if len(runs) else 0):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _BYTES, runs)
        np.add.at(counts[:, shift::8], text_of_run, lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64))
    return counts


def fingerprint_texts(column: pa.LargeStringArray, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """Unsigned fingerprints of texts: lower-cased ASCII, words between white space."""
    starts, flat = words.split(words.translate(column, words.LOWER))
    flat = flat.cast(pa.large_binary())
    sizes = np.diff(starts)
    if len(flat) >= shingle:
        count = len(flat) - shingle + 1
        joined = pc.binary_join_element_wise(*(flat.slice(k, count) for k in range(shingle)), pa.scalar(b" ", pa.large_binary()))
        text_of = np.repeat(np.arange(len(sizes)), sizes)
        inside = text_of[:count] == text_of[shingle - 1 :]
        joined = joined.filter(pa.array(inside)).to_pylist()
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(SEED)), np.uint64, len(joined))
    else:
        hashes = np.zeros(0, np.uint64)
    shingles = np.maximum(sizes - shingle + 1, 0)
    counts = _set_bits(hashes, np.concatenate([[0], np.cumsum(shingles)]))
    bits = counts * 2 > shingles[:, None]
    prints = np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel().astype(np.uint64)
    for short in np.flatnonzero((sizes > 0) & (sizes < shingle)):
        whole = b" ".join(flat.slice(starts[short], sizes[short]).to_pylist())
        prints[short] = xxhash.xxh64_intdigest(whole, SEED)
    return prints


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_hash, fingerprint`` (both hashes signed) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            prints = fingerprint_texts(words.texts(batch.column("text")), shingle)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(prints.view(np.int64))],
                ["doc_id", "text_hash", "fingerprint"],
            )

    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return hashed.mapInArrow(compute, "doc_id long, text_hash long, fingerprint long")


def _planes(prints: np.ndarray, spare: int) -> np.ndarray:
    """One row per bit: that bit of all fingerprints, 64 to a word, and ``spare`` empty words."""
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    packed = np.packbits(bits, axis=1, bitorder="little")
    out = np.zeros((BITS, 8 * (-(-len(prints) // 64) + spare)), np.uint8)
    out[:, : packed.shape[1]] = packed
    return out.view("<u8")


def _packed(flags: np.ndarray) -> np.ndarray:
    out = np.zeros(8 * -(-len(flags) // 64), np.uint8)
    packed = np.packbits(flags, bitorder="little")
    out[: len(packed)] = packed
    return out.view("<u8")


def close_pairs(planes: np.ndarray, ahead: int, excluded: np.ndarray, radius: int) -> np.ndarray:
    """Positions ``i`` whose fingerprint is within ``radius`` bits of that at ``i + ahead``.

    ``excluded`` marks positions that are not compared, a bit each. Distances are counted in
    carry-save form: ``counters[k]`` holds bit ``k`` of 64 distances, and a distance beyond
    the counters or the radius sets its bit in ``excluded``. Words that are all excluded drop out.
    """
    live = np.flatnonzero(excluded != ~np.uint64(0))
    out = excluded[live]
    word, bit = divmod(ahead, 64)
    width = int(radius).bit_length()
    counters = np.zeros((width, len(live)), np.uint64)
    for k in range(BITS):
        if not len(live):
            return live
        plane = planes[k]
        other = plane[live + word]
        if bit:
            other = (other >> np.uint64(bit)) | (plane[live + word + 1] << np.uint64(64 - bit))
        carry = plane[live] ^ other
        for row in counters:
            row ^= carry
            carry &= ~row
        out |= carry
        # A distance grows by one at a time, so passing the radius means reaching radius + 1.
        if radius + 1 < 1 << width:
            reached = np.full(len(live), ~np.uint64(0))
            for n, row in enumerate(counters):
                reached &= row if (radius + 1) >> n & 1 else ~row
            out |= reached
        if k % 4 == 3:
            keep = out != ~np.uint64(0)
            if not keep.all():
                live, out, counters = live[keep], out[keep], counters[:, keep]
    within = np.unpackbits((~out).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    rows, bits = np.nonzero(within)
    return live[rows] * 64 + bits


def link_buckets(prints: np.ndarray, sizes: np.ndarray, radius: int) -> np.ndarray:
    """For fingerprints in buckets, end to end, the position of each one's group in its bucket.

    Members of a group are joined by steps of at most ``radius`` bits inside the bucket.
    """
    # Larger buckets come first, so that only a leading part has partners far ahead.
    bucket = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((bucket, -sizes[bucket]))
    prints, bucket = prints[order], bucket[order]
    planes = _planes(prints, int(sizes.max()) // 64 + 2)
    group = np.arange(len(prints))
    largest = np.sort(sizes)[::-1]
    for ahead in range(1, int(sizes.max())):
        reach = int(largest[largest > ahead].sum())
        excluded = np.ones(-(-reach // 64) * 64, bool)
        stop = min(reach, len(prints) - ahead)
        excluded[:stop] = bucket[:stop] != bucket[ahead : ahead + stop]
        left = close_pairs(planes, ahead, _packed(excluded), radius)
        right = left + ahead
        apart = group[left] != group[right]
        if apart.any():
            for a, b in zip(left[apart].tolist(), right[apart].tolist(), strict=True):
                while group[a] != a:
                    a = group[a]
                while group[b] != b:
                    b = group[b]
                group[max(a, b)] = min(a, b)
            while (group[group] != group).any():
                group = group[group]
    out = np.empty(len(prints), np.int64)
    out[order] = order[group]
    return out


def _by_comparison(buckets: DataFrame, radius: int) -> DataFrame:
    """Links inside buckets, one from each fingerprint to its group's first: ``src, dst``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            sizes = pc.list_value_length(members).to_numpy()
            prints = members.flatten().to_numpy()
            ends = np.cumsum(sizes)
            first = 0
            while first < len(sizes):
                before = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, before + COMPARED_TOGETHER, side="right")))
                part = prints[before : ends[last - 1]]
                group = link_buckets(part.view(np.uint64), sizes[first:last].astype(np.int64), radius)
                linked = group != np.arange(len(part))
                yield pa.RecordBatch.from_arrays([pa.array(part[linked]), pa.array(part[group[linked]])], ["src", "dst"])
                first = last

    return buckets.select("members").mapInArrow(compare, "src long, dst long")


def _by_shared_neighbour(prints: DataFrame, radius: int) -> DataFrame:
    """Links between ``fingerprint`` rows of buckets that are too large to compare.

    Two values differ in at most two bits exactly when some value lies within one bit of
    both. Each fingerprint is filed under itself and its 64 one-bit changes; a file holds 65
    different fingerprints at most, all of them linked. A smaller radius is checked in the file.
    """
    flips = F.expr(f"concat(array(fingerprint), transform(sequence(0, {BITS - 1}), i -> fingerprint ^ shiftleft(1L, i)))")
    files = prints.distinct().select("fingerprint", F.explode(flips).alias("near"))
    members = files.groupBy("near").agg(F.collect_set("fingerprint").alias("members")).filter(F.size("members") > 1)
    if radius < 2:
        return _by_comparison(members, radius)
    return members.select(F.explode("members").alias("src"), F.array_min("members").alias("dst")).filter("src != dst")


def links(prints: DataFrame, radius: int = RADIUS, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """``src, dst`` between different values of ``fingerprint`` that connect all within ``radius``.

    Fingerprints that steps of at most ``radius`` bits join are joined by the links, whose
    number grows with that of the fingerprints and not with that of their pairs.
    """
    if not 0 < radius <= 2:
        raise ValueError("the radius is 1 or 2 bits")
    edges = [round(BITS * k / (radius + 1)) for k in range(radius + 2)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:], strict=False)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    bands = F.array(*(F.struct(F.lit(k).alias("band"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(signed)))
    filed = prints.select("fingerprint").distinct().select("fingerprint", F.explode(bands).alias("_")).select("fingerprint", "_.*")
    sizes = filed.groupBy("band", "bits").count().filter("count > 1")
    shared = filed.join(sizes, ["band", "bits"])
    buckets = shared.filter(F.col("count") <= bucket_limit).groupBy("band", "bits").agg(F.collect_list("fingerprint").alias("members"))
    crowded = shared.filter(F.col("count") > bucket_limit).select("fingerprint")
    return _by_comparison(buckets, radius).unionByName(_by_shared_neighbour(crowded, radius))


def group_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, text_hash, fingerprint, component_id, is_first`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own included;
    it is null only where all ids of a group are. ``is_first`` marks the group's rows with
    the smallest pair of id and text hash: one document, though it may be stored repeatedly.
    Null and empty texts have the fingerprint zero and link like any other.
    """
    spark = docs.sparkSession
    stored = f"{run_folder(spark, 'simhash')}/fingerprints"
    fingerprints(docs, shingle).write.parquet(stored)
    rows = spark.read.parquet(stored)
    row_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash")
    firsts = rows.groupBy("fingerprint").agg(F.min(row_key).alias("first"))
    roots = connected_components(links(firsts, radius)).select(F.col("node").alias("fingerprint"), "root")
    rooted = firsts.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("first"))
    named = rooted.select("fingerprint", "root").join(groups, "root").select("fingerprint", "first")
    return rows.join(named, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", F.col("first.doc_id").alias("component_id"),
        (row_key == F.col("first")).alias("is_first"),
    )


def keep_first_documents(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, in its own columns.

    The kept one has the smallest id, and of several texts with that id the smallest hash;
    where it is stored repeatedly, one row stays. Null and empty texts form a group like any
    other, null ids come last, and an empty table stays empty. Whatever other columns hold
    plays no part. Only the documents to remove are looked up, so the texts stay where they are
    while Spark can send those to every task.
    """
    named = ["doc_id", "text"]
    apart = set_apart(docs, named)
    stored = f"{run_folder(docs.sparkSession, 'simhash')}/marked"
    group_near_duplicates(apart, shingle, radius).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.first("is_first").alias("_first"), F.count("*").alias("_rows")
    ).filter("NOT _first OR _rows > 1").select("_id", "_hash", "_first").write.parquet(stored)
    marked = docs.sparkSession.read.parquet(stored)  # stored, so that the join knows how few they are
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    single = put_back(apart.join(marked, same, "left_anti"), docs, named)
    repeated = apart.join(marked.filter("_first"), same).dropDuplicates(["doc_id", "_hash"])
    return single.unionAll(put_back(repeated, docs, named))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every stored document."""
    grouped = group_near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
