"""Co-listening graphs: song pairs, artist PageRank and artist components.

Edges come from distinct (session, item) pairs joined on the session. Items seen in fewer sessions
than a pair threshold are pruned before the self-join, since such an item cannot be in a frequent
pair. Iterative algorithms keep the graph as DataFrames, cut the lineage with ``checkpoint()`` into the
cluster's checkpoint folder, and bring only one convergence number per step to the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.workspace import fresh_dir, shared_root


def _heard(songplays: DataFrame, item: str) -> DataFrame:
    """Distinct (sessionid, item), stored, because pairs need them several times and plays are costly to build."""
    spark, found = songplays.sparkSession, fresh_dir(songplays.sparkSession, "heard")
    seen = songplays.where(F.col(item).isNotNull()).select("sessionid", F.col(item).alias("item")).distinct()
    seen.write.parquet(found)
    return spark.read.schema(seen.schema).parquet(found)


def _pairs(seen: DataFrame, min_sessions: int) -> DataFrame:
    if min_sessions > 1:
        frequent = seen.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_sessions)
        seen = seen.join(frequent.select("item"), "item", "left_semi")
    left = seen.select("sessionid", F.col("item").alias("a"))
    right = seen.select("sessionid", F.col("item").alias("b"))
    pairs = left.join(right, "sessionid").where(F.col("a") < F.col("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("sessions"))
    return counts.where(F.col("sessions") >= min_sessions) if min_sessions > 1 else counts


def session_pairs(songplays: DataFrame, item: str, min_sessions: int = 1) -> DataFrame:
    """(a, b, sessions) for items a < b played in at least ``min_sessions`` common sessions."""
    return _pairs(_heard(songplays, item), min_sessions)


def co_listened_pairs(songplays: DataFrame, min_sessions: int = 5) -> DataFrame:
    return session_pairs(songplays, "songid", min_sessions).select(
        F.col("a").alias("song_a"), F.col("b").alias("song_b"), "sessions")


def _ensure_checkpoint_dir(spark) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_iter: int = 1000) -> DataFrame:
    """PageRank over a weighted, symmetric edge list (src, dst, w); nodes are edge endpoints.

    rank(b) = (1-d)/N + d * sum_a rank(a) * w(a,b) / out(a), solved until no rank would move by more than ``tol`` if the
    equation were applied once more. As w is symmetric, the equations for x = rank / out are symmetric and positive
    definite, so conjugate gradients solve them in far fewer passes over the edges than applying them again and again.
    A pass shuffles only the contributions (pre-summed per destination inside each task). Every node of a symmetric
    edge list receives a contribution, so no node drops out.
    """
    spark = edges.sparkSession
    _ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = edges.select("src", "dst", "w").repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)
    out = links.groupBy("src").agg(F.sum("w").alias("out")).select(F.col("src").alias("node"), "out").checkpoint()
    n = out.count()
    if not n:  # no edges, no nodes
        return out.select("node", F.lit(0.0).alias("rank"))
    start = (1 - damping) / n
    # gap: how far each rank would move; towards: the direction in which x is changed next
    state = out.select("node", "out", F.lit(0.0).alias("x"), F.lit(start).alias("gap"), (F.lit(start) / F.col("out")).alias("towards"))
    square = F.sum(F.col("gap") * F.col("gap") / F.col("out"))
    size = state.agg(square).first()[0]
    for _ in range(max_iter):
        offers = links.join(state.select(F.col("node").alias("src"), "towards"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("w") * F.col("towards")).alias("offered"))
        state = state.join(offers, "node").withColumn("change", F.col("out") * F.col("towards") - F.lit(damping) * F.col("offered"))
        state = state.drop("offered").repartition(parts, "node").checkpoint()
        step = size / state.agg(F.sum(F.col("towards") * F.col("change"))).first()[0]
        state = state.select("node", "out", (F.col("x") + F.lit(step) * F.col("towards")).alias("x"),
                             (F.col("gap") - F.lit(step) * F.col("change")).alias("gap"), "towards")
        before, (size, furthest) = size, state.agg(square, F.max(F.abs("gap"))).first()
        if furthest <= tol:
            break
        state = state.withColumn("towards", F.col("gap") / F.col("out") + F.lit(size / before) * F.col("towards"))
    else:
        raise RuntimeError(f"ranks still move by {furthest} after {max_iter} steps")
    links.unpersist()
    return state.select("node", (F.col("x") * F.col("out")).alias("rank"))


def artist_rank(songplays: DataFrame) -> DataFrame:
    """PageRank of artists linked by the number of sessions in which both were played."""
    pairs = session_pairs(songplays, "artistid")
    edges = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.col("sessions").cast("double").alias("w"))
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
    return pagerank(both).select(F.col("node").alias("artistid"), "rank")


def connected_components(nodes: DataFrame, edges: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """Component label (smallest node id reachable) per node, by iterated minimum-label propagation.

    ``nodes`` has ``node``; ``edges`` has ``src``, ``dst`` (either direction is enough).
    """
    spark = nodes.sparkSession
    _ensure_checkpoint_dir(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.persist(StorageLevel.MEMORY_AND_DISK)
    labels = nodes.select("node", F.col("node").alias("label")).persist(StorageLevel.MEMORY_AND_DISK)
    i = 0
    while True:
        i += 1
        offers = both.join(labels.withColumnRenamed("node", "src"), "src").groupBy("dst").agg(
            F.min("label").alias("offer"))
        new = (labels.join(offers.withColumnRenamed("dst", "node"), "node", "left")
               .select("node", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label")))
        new = new.checkpoint() if i % checkpoint_every == 0 else new.persist(StorageLevel.MEMORY_AND_DISK)
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels.unpersist()
        labels = new
        if changed == 0:
            break
    both.unpersist()
    return labels


def artist_components(songplays: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Connected components of artists linked by at least ``min_sessions`` common sessions."""
    heard = _heard(songplays, "artistid")
    nodes = heard.select(F.col("item").alias("node")).distinct()
    links = _pairs(heard, min_sessions).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    labels = connected_components(nodes, links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("artistid"), F.col("label").alias("component"),
                                              "size")
