"""Exact search for the largest inner products with M-trees.

With one more component that lifts all vectors to the same length, the largest inner product
belongs to the nearest vector, so a metric tree can search for it. Vectors are dealt into
regions by their nearest pivot, and large regions into several trees of pages. A page knows
its centre, its covering radius and its distance to the centre above. A search opens the most
promising page first, and the triangle inequality on those stored distances rules out pages
and vectors before their own distance is computed.

A query first meets one tree of its own region. The products found there bound what it still
needs, and it goes on only to regions whose radius allows as much. On clustered vectors that
spares most regions; vectors without any clusters are all compared.
"""

import heapq
import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmetrics.sources.workdir import run_folder

SCALE = 1024
NEIGHBOURS = 10

#: A tree holds about so many vectors, and meets about so many queries at once.
TREE_ROWS = 4096
QUERY_BLOCK = 2048
#: There is a region for every so many vectors, but at most ``PIVOTS``, as all tasks know the pivots.
REGION_ROWS = 1024
PIVOTS = 1024
#: Pivots are chosen among so many times as many vectors.
SAMPLE = 8
PAGE = 64
FAN_OUT = 16

#: The score of a place that no vector takes.
NOTHING = -np.inf


class MetricTree:
    """Arrays of pages and of the vectors below them; a page without children holds vectors."""

    FIELDS = ("ids", "vectors", "to_centre", "centres", "radii", "to_parent", "first", "last", "leaf", "level")

    def __init__(self, **fields: np.ndarray):
        self.__dict__.update(fields)

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, seed: int = 1) -> "MetricTree":
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order].astype(float)
        squares = (vectors**2).sum(axis=1)
        level = squares.max(initial=0.0)
        lifted = np.concatenate([vectors, np.sqrt(level - squares)[:, None]], axis=1)
        random = np.random.default_rng(seed)
        pages, members = [], []

        def page(rows: np.ndarray, above: np.ndarray | None) -> tuple:
            centre = lifted[rows].mean(axis=0)
            away = np.sqrt(((lifted[rows] - centre) ** 2).sum(axis=1))
            distance = 0.0 if above is None else float(np.sqrt(((centre - above) ** 2).sum()))
            return rows, centre, away, distance

        # Pages are laid out level by level, so the children of a page are neighbours.
        waiting = [page(np.arange(len(ids)), None)]
        while waiting:
            rows, centre, away, distance = waiting.pop(0)
            entry = {"centre": centre, "radius": away.max(initial=0.0), "to_parent": distance}
            pages.append(entry)
            groups = []
            if len(rows) > PAGE:
                chosen = lifted[random.choice(rows, min(FAN_OUT, -(-len(rows) // PAGE) + 1), replace=False)]
                nearest = ((chosen**2).sum(axis=1) - 2 * lifted[rows] @ chosen.T).argmin(axis=1)
                groups = [rows[nearest == k] for k in np.unique(nearest)]
                if len(groups) == 1:  # equal vectors don't separate
                    groups = np.array_split(rows, 2)
            entry["leaf"] = not groups
            if groups:
                entry["first"] = len(pages) + len(waiting)
                entry["last"] = entry["first"] + len(groups)
                waiting += [page(g, centre) for g in groups]
            else:
                entry["first"] = sum(len(r) for r, _ in members)
                entry["last"] = entry["first"] + len(rows)
                members.append((rows, away))
        rows = np.concatenate([r for r, _ in members])
        return cls(
            ids=ids[rows], vectors=vectors[rows], to_centre=np.concatenate([a for _, a in members]),
            centres=np.stack([p["centre"] for p in pages]), level=np.array(level), leaf=np.array([p["leaf"] for p in pages]),
            **{name: np.array([p[key] for p in pages]) for name, key in (("radii", "radius"), ("to_parent", "to_parent"), ("first", "first"), ("last", "last"))},
        )

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{f: getattr(self, f) for f in self.FIELDS})
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> "MetricTree":
        with np.load(io.BytesIO(data), allow_pickle=False) as stored:
            return cls(**{f: stored[f] for f in cls.FIELDS})

    def search(self, queries: np.ndarray, own_ids: np.ndarray, least: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``count`` largest products of each query, ties to smaller ids.

        A row of ``queries`` skips the vectors with its own id; missing results have the score
        ``NOTHING``. Products below ``least``, one number per query, may be missing. The queries go through the tree together: the page that is most promising
        for any of them comes first, and meets those it can still help.
        """
        squares = (queries**2).sum(axis=1)
        base = squares + float(self.level)
        slack = 1e-6 * (1.0 + np.sqrt(base))
        scores = np.full((len(queries), count), NOTHING)
        ids = np.full((len(queries), count), np.iinfo(np.int64).max)
        reach = np.sqrt(np.maximum(0.0, base - 2 * least))

        def away(centres: np.ndarray, asking: np.ndarray) -> np.ndarray:
            """Distances of some queries from some centres; queries have no lifted component."""
            products = queries[asking] @ centres[:, :-1].T
            return np.sqrt(np.maximum(0.0, squares[asking, None] + (centres**2).sum(axis=1) - 2 * products))

        everyone = np.arange(len(queries))
        heap = [(0.0, 0, everyone, away(self.centres[:1], everyone)[:, 0])]
        while heap:
            _, at, asking, distance = heapq.heappop(heap)
            live = distance - self.radii[at] <= (reach + slack)[asking]
            asking, distance = asking[live], distance[live]
            if not len(asking):
                continue
            part = slice(self.first[at], self.last[at])
            within = (reach + slack)[asking, None]
            if not self.leaf[at]:
                hopeful = np.abs(distance[:, None] - self.to_parent[part]) - self.radii[part] <= within
                near = np.flatnonzero(hopeful.any(axis=0))
                distances = away(self.centres[part][near], asking)
                for k, child in enumerate((near + part.start).tolist()):
                    chosen = hopeful[:, near[k]]
                    if chosen.any():
                        bound = float((distances[chosen, k] - self.radii[child]).min())
                        heapq.heappush(heap, (bound, child, asking[chosen], distances[chosen, k]))
                continue
            near = np.flatnonzero((np.abs(distance[:, None] - self.to_centre[part]) <= within).any(axis=0)) + part.start
            found = queries[asking] @ self.vectors[near].T
            found[own_ids[asking, None] == self.ids[near]] = NOTHING
            better = (found >= scores[asking, -1:]).any(axis=1)
            asking, found = asking[better], found[better]
            # By id first, so that the stable order by score leaves ties to smaller ids.
            all_ids = np.concatenate([ids[asking], np.broadcast_to(self.ids[near], found.shape)], axis=1)
            all_scores = np.concatenate([scores[asking], found], axis=1)
            order = np.argsort(all_ids, axis=1, kind="stable")
            order = np.take_along_axis(order, np.argsort(-np.take_along_axis(all_scores, order, axis=1), axis=1, kind="stable"), axis=1)[:, :count]
            scores[asking] = np.take_along_axis(all_scores, order, axis=1)
            ids[asking] = np.take_along_axis(all_ids, order, axis=1)
            full = asking[scores[asking, -1] > NOTHING]
            reach[full] = np.minimum(reach[full], np.sqrt(np.maximum(0.0, base[full] - 2 * scores[full, -1])))
        return scores, ids


def whole_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector, size`` with components ``floor(scale * x)``.

    Rows without id or vector, and vectors with null, infinite or NaN components, are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return rows.filter(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False))).select(
        "vec_id", whole.alias("vector"), F.size("embedding").alias("size")
    )


def far_apart(vectors: pd.Series, wanted: int) -> list[np.ndarray]:
    """Up to ``wanted`` different vectors, each the farthest from those before it.

    So every cluster gets one before any gets a second, and regions stay narrow. Vectors of
    another length are farther than any other.
    """
    sizes = vectors.map(len).to_numpy()
    same = {size: np.flatnonzero(sizes == size) for size in np.unique(sizes)}
    tables = {size: np.stack(vectors.iloc[at].to_numpy()) for size, at in same.items()}
    squares = {size: (table**2).sum(axis=1) for size, table in tables.items()}
    away, chosen = np.full(len(vectors), np.inf), []
    while len(chosen) < wanted and away.max(initial=0.0) > 0:
        best = int(away.argmax())
        size, vector = sizes[best], vectors.iloc[best]
        chosen.append(vector)
        away[same[size]] = np.minimum(away[same[size]], squares[size] - 2 * tables[size] @ vector + (vector**2).sum())
        away[best] = 0.0
    return chosen


class Regions:
    """Pivots, each with the vectors that are nearest to it; vectors of a length without pivot share ``OTHERS``."""

    OTHERS = -1

    def __init__(self, pivots: list[np.ndarray]):
        self.of_size = {}
        for size in {len(p) for p in pivots}:
            regions = [k for k, p in enumerate(pivots) if len(p) == size]
            self.of_size[size] = np.array(regions), np.array([pivots[k] for k in regions], float).reshape(len(regions), size)
        self.radii = np.zeros(len(pivots))

    def _by_size(self, vectors: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Places, vectors, regions and pivots of each length that has pivots."""
        sizes = vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            if size in self.of_size:
                at = np.flatnonzero(sizes == size)
                yield at, np.stack(vectors.iloc[at].to_numpy()), *self.of_size[size]

    def nearest(self, vectors: pd.Series) -> pd.DataFrame:
        """The ``region`` of each vector and how far ``away`` its pivot is."""
        region, away = np.full(len(vectors), self.OTHERS), np.zeros(len(vectors))
        for at, rows, regions, pivots in self._by_size(vectors):
            best = ((pivots**2).sum(axis=1) - 2 * rows @ pivots.T).argmin(axis=1)
            region[at], away[at] = regions[best], np.sqrt(((rows - pivots[best]) ** 2).sum(axis=1))
        return pd.DataFrame({"region": region, "away": away})

    def reachable(self, vectors: pd.Series, least: pd.Series) -> pd.Series:
        """The regions that can hold a product of at least ``least`` with each query."""
        found = pd.Series([[self.OTHERS]] * len(vectors))
        for at, rows, regions, pivots in self._by_size(vectors):
            lengths = np.sqrt((rows**2).sum(axis=1))[:, None]
            most = rows @ pivots.T + lengths * self.radii[regions]
            slack = 1e-9 * (1.0 + lengths * (np.sqrt((pivots**2).sum(axis=1)) + self.radii[regions]))
            hopeful = most + slack >= least.to_numpy()[at, None]
            for k, row in zip(at.tolist(), hopeful, strict=True):
                found.iat[k] = regions[row].tolist()
        return found


def _deal(vectors: DataFrame, folder: str) -> tuple[Regions, DataFrame, DataFrame]:
    """The regions of ``vectors``, the number of trees of each, and the stored trees."""
    spark = vectors.sparkSession
    wanted = min(PIVOTS, -(-vectors.count() // REGION_ROWS))
    # The whole row decides, so that neither repeated ids nor repeated vectors fill the sample.
    sample = vectors.orderBy(F.xxhash64("vec_id", "vector"), "vec_id").limit(SAMPLE * wanted).select("vector").toArrow()
    regions = Regions(far_apart(sample["vector"].to_pandas(), wanted))
    near = F.pandas_udf(regions.nearest, "region int, away double")
    vectors.withColumn("near", near("vector")).select("vec_id", "vector", "size", "near.*").write.parquet(f"{folder}/vectors")
    placed = spark.read.parquet(f"{folder}/vectors")
    known = placed.groupBy("region").agg(F.count("*").alias("rows"), F.max("away").alias("radius")).collect()
    for row in known:  # at most one more than there are pivots
        if row.region != regions.OTHERS:
            regions.radii[row.region] = row.radius
    trees = spark.createDataFrame([(row.region, -(-row.rows // TREE_ROWS)) for row in known], "region int, trees int")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        tree = MetricTree.build(rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy()))
        return rows[["size", "region", "part"]].iloc[:1].assign(tree=[tree.dump()])

    part = F.pmod(F.xxhash64("vec_id", "vector"), "trees").cast("int")
    parts = placed.join(F.broadcast(trees), "region").withColumn("part", part).repartition(2 * wanted + 1, "size", "region", "part")
    parts.groupBy("size", "region", "part").applyInPandas(build, "size int, region int, part int, tree binary").write.parquet(f"{folder}/trees")
    return regions, trees, spark.read.parquet(f"{folder}/trees")


def _search(trees: DataFrame, asked: DataFrame, parts: Column, blocks: int, count: int) -> DataFrame:
    """``query_id, query, vec_id, score``: the best of each tree for the queries that it meets.

    ``asked`` names a region for each query, and ``parts`` the trees of that region. Trees and
    blocks of queries are sent once to where they meet.
    """
    block = F.pmod(F.hash("query"), F.lit(blocks))
    sent = asked.groupBy("size", "region", parts.alias("parts"), block.alias("block")).agg(
        F.collect_list(F.struct("vec_id", "vector", "query", "least")).alias("queries")
    ).select("size", "region", F.explode("parts").alias("part"), "queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tree = MetricTree.load(batch.column("tree")[row].as_py())
                asked = batch.column("queries").slice(row, 1).flatten()
                own_ids, hashes, least = (asked.field(name).to_numpy() for name in ("vec_id", "query", "least"))
                queries = asked.field("vector").flatten().to_numpy().reshape(len(asked), tree.vectors.shape[1])
                scores, ids = tree.search(queries, own_ids, least, count)
                at, place = np.nonzero(scores > NOTHING)
                columns = own_ids[at], hashes[at], ids[at, place], scores[at, place].astype(np.int64)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query_id", "query", "vec_id", "score"])

    keys = ["size", "region", "part"]
    met = trees.join(sent.repartition(min(4096, 2 * trees.count() + 1), *keys), keys).select("tree", "queries")
    return met.mapInArrow(search, "query_id long, query long, vec_id long, score long")


def largest_products(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its ``count`` largest inner products.

    Both tables are ``whole_vectors``. Rows with the query's own id don't count, equal scores
    rank by id, and vectors only meet vectors of their length. Repeated queries count once.
    Scores are exact below 2^53.
    """
    folder = run_folder(vectors.sparkSession, "metric-search")
    regions, counts, trees = _deal(vectors, folder)
    once = queries.dropDuplicates(["vec_id", "vector"]).withColumn("query", F.xxhash64("vector"))
    blocks = max(1, -(-once.count() // QUERY_BLOCK))

    near = F.pandas_udf(regions.nearest, "region int, away double")
    home = once.withColumn("region", near("vector")["region"]).withColumn("least", F.lit(NOTHING)).join(F.broadcast(counts), "region")
    one_tree = F.array(F.pmod("query", "trees").cast("int"))
    first = _search(trees, home, one_tree, blocks, count).groupBy("query_id", "query").agg(
        F.when(F.count("*") >= count, F.min("score")).cast("double").alias("least")
    )
    first.write.parquet(f"{folder}/least")
    least = vectors.sparkSession.read.parquet(f"{folder}/least").withColumnRenamed("query_id", "vec_id")
    bounded = once.join(least, ["vec_id", "query"], "left").withColumn("least", F.coalesce("least", F.lit(NOTHING)))

    reachable = F.pandas_udf(regions.reachable, "array<int>")
    further = bounded.withColumn("region", F.explode(reachable("vector", "least"))).join(F.broadcast(counts), "region")
    found = _search(trees, further, F.sequence(F.lit(0), F.col("trees") - 1), blocks, count)
    ordered = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ordered)).filter(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest inner products of every hundredth stored embedding with all others."""
    vectors = whole_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return largest_products(vectors, vectors.filter("vec_id % 100 = 0"))
