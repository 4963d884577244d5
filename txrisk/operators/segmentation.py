"""RFM segmentation and the proxy risk label.

Customers are z-scored on recency, frequency and monetary value and clustered
with Lloyd's k-means.  The z-scores are packed into blocks of numbers once.  Every
round is then one distributed job over these blocks: each task assigns its
customers to their nearest centroids and returns one row of counts and sums per
cluster.  Centroid sums are taken as whole numbers, which add up exactly in any
order, so clusters do not depend on partitioning.  Seeds are picked by rank,
not by random draws, so the label is reproducible.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.ranking import rank_rows
from txrisk.schema import KEY
from txrisk.session import cut_lineage

RFM = ["Recency", "Frequency", "Monetary"]
Z = ["z_recency", "z_frequency", "z_monetary"]
#: Rows of a block.  With the two scales, sums over a block stay below 2**53, where doubles are exact.
BLOCK_ROWS = 1 << 14
WHOLE_SCALE, REST_SCALE = 1 << 20, 1 << 38
CUSTOMERS_PER_TASK = 100_000


@dataclass
class ScalerState:
    """Means and population deviations of the RFM columns (0 replaced by 1)."""

    means: list[float]
    sds: list[float]


@dataclass
class KMeansRound:
    round: int
    shift: float
    inertia: float
    sizes: list[int]


@dataclass
class KMeansResult:
    centroids: list[list[float]]
    rounds: list[KMeansRound] = field(default_factory=list)


@dataclass
class ProxyLabelState:
    scaler: ScalerState
    centroids: list[list[float]]
    high_risk_cluster: int
    mean_recency: float


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def fit_scaler(rfm: DataFrame) -> ScalerState:
    """Population mean and deviation of each RFM column over finite customers."""
    usable = rfm.filter(finite(F.col("Monetary")))
    aggs = []
    for c in RFM:
        aggs += [F.avg(F.col(c).cast("double")), F.stddev_pop(F.col(c).cast("double"))]
    row = usable.agg(*aggs).first()
    means = [float(row[2 * i]) if row[2 * i] is not None else 0.0 for i in range(3)]
    sds = []
    for i in range(3):
        sd = row[2 * i + 1]
        sds.append(1.0 if sd is None or sd == 0.0 else float(sd))
    return ScalerState(means, sds)


def standardize(rfm: DataFrame, scaler: ScalerState) -> DataFrame:
    """Adds the z-scores; customers with non-finite Monetary are dropped."""
    return rfm.filter(finite(F.col("Monetary"))).withColumns(
        {
            z: (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
            for z, c, m, s in zip(Z, RFM, scaler.means, scaler.sds)
        }
    )


def nearest(centroids: list[list[float]]) -> tuple[Column, Column]:
    """(cluster id, squared distance) of the nearest centroid; lowest id on a tie.

    Every centroid is an expression of its own: Spark compiles these, but not a
    function that is applied to the elements of an array.
    """
    off = lambda z, v: F.col(z) - F.lit(float(v))
    distance = lambda c: sum((off(z, v) * off(z, v) for z, v in zip(Z, c)), F.lit(0.0))
    best = F.array_min(F.array(*[F.struct(distance(c).alias("d"), F.lit(j).alias("id")) for j, c in enumerate(centroids)]))
    return best.getField("id"), best.getField("d")


def seed_parts(z: DataFrame, ks: dict[str, list[int]]) -> dict[str, dict[int, list[list[float]]]]:
    """Starting centroids for each ``part`` of ``z`` and each number of clusters wanted of it.

    Centroid j of k starts at the customer ranked floor((2j+1) n / 2k) by
    (Recency, key); all positions are read from one ranking.
    """
    sizes = {r["part"]: r["count"] for r in z.groupBy("part").count().collect()}
    positions = {}
    for part, wanted in ks.items():
        n = sizes.get(part, 0)
        if wanted and n < max(wanted):
            raise ValueError(f"k-means needs at least {max(wanted)} customers, found {n}")
        positions[part] = {k: [((2 * j + 1) * n) // (2 * k) for j in range(k)] for k in wanted}
    ranked = rank_rows(z.select("part", KEY, "Recency", *Z), order_by=["Recency", KEY], group_by=["part"])
    wanted = F.lit(False)
    for part, by_k in positions.items():
        wanted |= (F.col("part") == part) & F.col("_rank").isin(sorted({p for ps in by_k.values() for p in ps}))
    rows = ranked.filter(wanted).select("part", "_rank", *Z).collect()
    at = {(r["part"], r["_rank"]): [float(r[c]) for c in Z] for r in rows}
    return {part: {k: [at[part, p] for p in ps] for k, ps in by_k.items()} for part, by_k in positions.items()}


def seed_centroids_for(z: DataFrame, ks: list[int]) -> dict[int, list[list[float]]]:
    """Starting centroids of all of ``z`` for several numbers of clusters."""
    return seed_parts(z.withColumn("part", F.lit("all")), {"all": ks})["all"]


def seed_centroids(z: DataFrame, k: int) -> list[list[float]]:
    """Centroid j starts at the customer ranked floor((2j+1) n / 2k) by (Recency, key)."""
    return seed_centroids_for(z, [k])[k]


def assign_runs(z: DataFrame, centroids: dict[str, list[list[float]]], parts: dict[str, str] | None = None) -> DataFrame:
    """``z`` once for each run, with ``run``, ``Cluster`` and ``_distance``.

    ``parts`` names the part of ``z`` that a run clusters; without it every
    run clusters all customers.
    """
    found = []
    for run, own in centroids.items():
        cid, distance = nearest(own)
        row = F.struct(F.lit(run).alias("run"), cid.alias("Cluster"), distance.alias("_distance"))
        found.append(F.when(F.col("part") == parts[run], row) if parts else row)
    return z.select("*", F.inline(F.array_compact(F.array(*found))))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``part`` and z-scores as blocks of up to ``BLOCK_ROWS`` points of one part."""
    waiting = defaultdict(list)

    def block(part: str | None, points: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.string()), "points": pa.array([points.tobytes()], pa.binary())})

    for batch in batches:
        points = np.column_stack([batch.column(z).to_numpy(zero_copy_only=False) for z in Z])
        parts = batch.column("part").dictionary_encode()
        which = parts.indices.to_numpy(zero_copy_only=False)
        for n, part in enumerate(parts.dictionary.to_pylist()):
            waiting[part].append(points[which == n])
            if sum(map(len, waiting[part])) >= BLOCK_ROWS:
                joined = np.concatenate(waiting[part])
                whole = len(joined) - len(joined) % BLOCK_ROWS
                yield from (block(part, joined[at : at + BLOCK_ROWS]) for at in range(0, whole, BLOCK_ROWS))
                waiting[part] = [joined[whole:]]
    for part, rest in waiting.items():
        if sum(map(len, rest)):
            yield block(part, np.concatenate(rest))


def pack_points(z: DataFrame) -> DataFrame:
    """The z-scores of each ``part`` in blocks, dealt over as many tasks as their number calls for."""
    tasks = -(-max(1, z.count()) // CUSTOMERS_PER_TASK)
    return z.select("part", *Z).coalesce(tasks).mapInArrow(_blocks, "part string, points binary")


def _block_sums(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per cluster: customers, squared distances, and the z-scores' sums in two whole numbers each."""
    k = len(centroids)
    columns = np.ascontiguousarray(points.T)
    distance = np.stack([sum((column - value) ** 2 for column, value in zip(columns, c)) for c in centroids])
    cluster = distance.argmin(axis=0)  # the lowest number on a tie
    total = lambda weights: np.bincount(cluster, weights, k)
    scaled = columns * WHOLE_SCALE
    whole = np.rint(scaled)
    rest = np.rint((scaled - whole) * REST_SCALE)
    sums = np.stack([total(c) for pair in zip(whole, rest) for c in pair], axis=1).astype(np.int64)
    return np.bincount(cluster, minlength=k), total(distance.min(axis=0)), sums


def cluster_sums(blocks: DataFrame, centroids: dict[str, list[list[float]]], parts: dict[str, str]) -> dict[str, tuple[list[int], float, list[list[int]]]]:
    """Per run: customers of each cluster, inertia, and the exact sums of their z-scores.

    The sums are in units of 1 / (WHOLE_SCALE * REST_SCALE).
    """
    names = [f"{side}_{z}" for z in Z for side in ("whole", "rest")]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            for part, packed in zip(batch.column("part").to_pylist(), batch.column("points")):
                points = np.frombuffer(packed.as_buffer(), np.float64).reshape(-1, len(Z))
                for run, own in centroids.items():
                    if parts[run] == part:
                        new = _block_sums(points, np.array(own))
                        found[run] = tuple(a + b for a, b in zip(found[run], new)) if run in found else new
        for run, (sizes, inertia, sums) in found.items():
            columns = {"run": [run] * len(sizes), "Cluster": np.arange(len(sizes), dtype=np.int32), "n": sizes, "inertia": inertia}
            yield pa.RecordBatch.from_pydict(columns | dict(zip(names, sums.T.copy())))

    schema = "run string, Cluster int, n long, inertia double, " + ", ".join(f"{name} long" for name in names)
    results = {run: ([0] * len(own), 0.0, [[0] * len(Z) for _ in own]) for run, own in centroids.items()}
    for row in blocks.mapInArrow(step, schema).collect():  # one row per task, run and cluster
        sizes, inertia, sums = results[row["run"]]
        sizes[row["Cluster"]] += row["n"]
        for i, z in enumerate(Z):
            sums[row["Cluster"]][i] += row[f"whole_{z}"] * REST_SCALE + row[f"rest_{z}"]
        results[row["run"]] = sizes, inertia + row["inertia"], sums
    return results


def lloyd_runs(
    z: DataFrame, starts: dict[str, list[list[float]]], max_iter: int = 300, tol: float = 1e-4, parts: dict[str, str] | None = None
) -> dict[str, KMeansResult]:
    """Deterministic Lloyd rounds of several runs over one materialized z-score table.

    All runs advance in the same job, one per round; a run that has settled
    drops out.
    """
    results = {run: KMeansResult(centroids=centroids) for run, centroids in starts.items()}
    moving = list(starts)
    blocks = pack_points(z if parts else z.withColumn("part", F.lit("all"))).persist()
    for r in range(1, max_iter + 1):
        found = cluster_sums(blocks, {run: results[run].centroids for run in moving}, parts or dict.fromkeys(moving, "all"))
        for run, (sizes, inertia, sums) in found.items():
            old = results[run].centroids
            new = [[s / (n * WHOLE_SCALE * REST_SCALE) for s in own] if n else centroid for centroid, n, own in zip(old, sizes, sums)]
            shift = sum((a - b) ** 2 for before, after in zip(old, new) for a, b in zip(before, after))
            results[run].rounds.append(KMeansRound(r, shift, inertia, sizes))
            results[run].centroids = new
            if shift <= tol:
                moving.remove(run)
        if not moving:
            break
    blocks.unpersist()
    return results


def lloyd(
    z: DataFrame,
    k: int = 3,
    max_iter: int = 300,
    tol: float = 1e-4,
    init: list[list[float]] | None = None,
) -> KMeansResult:
    """Deterministic Lloyd rounds over a materialized z-score table."""
    return lloyd_runs(z, {"all": init or seed_centroids(z, k)}, max_iter, tol)["all"]


def label_runs(rfm: DataFrame, runs: dict[str, tuple[str, int]]) -> DataFrame:
    """``run, part``, key, ``Cluster`` and ``is_high_risk`` of every customer under each run.

    ``rfm`` holds the RFM values of one or more ``part``s; a run names its
    part and its number of clusters.  Each part is scaled by itself.  Customers
    with a monetary value that isn't finite have no label and no row.
    """
    usable = rfm.filter(finite(F.col("Monetary")))
    moments = [f(F.col(c).cast("double")).alias(f"{name}_{c}") for c in RFM for name, f in (("mean", F.avg), ("sd", F.stddev_pop))]
    scales = usable.groupBy("part").agg(*moments)  # one row per part
    sd = lambda c: F.when(F.col(f"sd_{c}") == 0, 1.0).otherwise(F.col(f"sd_{c}"))
    scaled = usable.join(F.broadcast(scales), "part").select(
        "part", KEY, *RFM, *[((F.col(c).cast("double") - F.col(f"mean_{c}")) / sd(c)).alias(z) for z, c in zip(Z, RFM)]
    )
    z = cut_lineage(scaled)
    parts = {run: part for run, (part, _) in runs.items()}
    seeds = seed_parts(z, {part: sorted({k for p, k in runs.values() if p == part}) for part in set(parts.values())})
    found = lloyd_runs(z, {run: seeds[part][k] for run, (part, k) in runs.items()}, parts=parts)
    assigned = assign_runs(z, {run: result.centroids for run, result in found.items()}, parts)
    recency = assigned.groupBy("run", "Cluster").agg(F.avg(F.col("Recency").cast("double")).alias("recency"))
    # One row per run: the cluster of the highest mean recency, the lowest number on a tie.
    high = recency.groupBy("run").agg(F.min(F.struct((-F.col("recency")).alias("order"), "Cluster")).alias("top")).select("run", F.col("top.Cluster").alias("high"))
    return assigned.join(F.broadcast(high), "run").select("run", "part", KEY, "Cluster", (F.col("Cluster") == F.col("high")).cast("int").alias("is_high_risk"))


def assign_clusters(z: DataFrame, centroids: list[list[float]]) -> DataFrame:
    cid, dist = nearest(centroids)
    return z.withColumns({"Cluster": cid, "_distance": dist})


def pick_high_risk(clustered: DataFrame) -> tuple[int, float]:
    """Cluster with the highest mean unscaled Recency; lowest id on a tie."""
    top = (
        clustered.groupBy("Cluster")
        .agg(F.avg(F.col("Recency").cast("double")).alias("mean_recency"))
        .orderBy(F.desc("mean_recency"), F.asc("Cluster"))
        .limit(1)
        .first()
    )
    return int(top["Cluster"]), float(top["mean_recency"])


class ProxyLabeler:
    """Fits scaler, centroids and the high-risk cluster; labels any RFM batch."""

    def __init__(self, k: int = 3, max_iter: int = 300, tol: float = 1e-4):
        self.k, self.max_iter, self.tol = k, max_iter, tol

    def fit(self, rfm: DataFrame) -> tuple[ProxyLabelState, KMeansResult]:
        scaler = fit_scaler(rfm)
        z = standardize(rfm, scaler).select(KEY, *RFM, *Z)
        z = z.persist()
        km = lloyd(z, self.k, self.max_iter, self.tol)
        high, mean_rec = pick_high_risk(assign_clusters(z, km.centroids))
        z.unpersist()
        return ProxyLabelState(scaler, km.centroids, high, mean_rec), km

    @staticmethod
    def transform(rfm: DataFrame, state: ProxyLabelState) -> DataFrame:
        """Customer, RFM, Cluster and is_high_risk; null label for non-finite money."""
        cid, _ = nearest(state.centroids)
        ok = finite(F.col("Monetary"))
        scaled = rfm.withColumns(
            {
                z: (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
                for z, c, m, s in zip(Z, RFM, state.scaler.means, state.scaler.sds)
            }
        )
        cluster = F.when(ok, cid)
        return scaled.select(
            KEY,
            "Recency",
            "Frequency",
            "Monetary",
            cluster.alias("Cluster"),
            F.when(ok, (cid == F.lit(state.high_risk_cluster)).cast("int")).alias("is_high_risk"),
        )


def cluster_profile(labels: DataFrame, state: ProxyLabelState, k: int) -> DataFrame:
    """Centroids in original units, cluster sizes and the high-risk flag."""
    spark = labels.sparkSession
    rows = []
    for j, c in enumerate(state.centroids):
        orig = [c[i] * state.scaler.sds[i] + state.scaler.means[i] for i in range(3)]
        flag = "YES (Target=1)" if j == state.high_risk_cluster else "NO (Target=0)"
        rows.append((j, *orig, flag))
    centres = spark.createDataFrame(
        rows,
        "Cluster int, Mean_Recency double, Mean_Frequency double, Mean_Monetary double, High_Risk_Label string",
    )
    sizes = labels.filter(F.col("Cluster").isNotNull()).groupBy("Cluster").agg(F.count(F.lit(1)).alias("customers"))
    return (
        centres.join(F.broadcast(sizes), "Cluster", "left")
        .select(
            "Cluster",
            "Mean_Recency",
            "Mean_Frequency",
            "Mean_Monetary",
            F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
            "High_Risk_Label",
        )
    )


def label_distribution(labels: DataFrame) -> DataFrame:
    """Customers and share per class; both classes always present."""
    spark = labels.sparkSession
    classes = spark.createDataFrame([(0,), (1,)], "is_high_risk int")
    counts = (
        labels.filter(F.col("is_high_risk").isNotNull())
        .groupBy("is_high_risk")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    total = counts.agg(F.sum("customers").alias("_total"))
    return (
        classes.join(counts, "is_high_risk", "left")
        .crossJoin(F.broadcast(total))
        .select(
            "is_high_risk",
            F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
            F.coalesce(
                F.try_divide(F.col("customers") * F.lit(100.0), F.col("_total")), F.lit(0.0)
            ).alias("percentage"),
        )
    )
