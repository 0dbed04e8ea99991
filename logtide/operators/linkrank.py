"""Link importance of site pages from referrer-to-page traffic (PageRank).

Power iteration on DataFrames: each step joins the weighted edges with the
current ranks and sums contributions per target page. Rank held by pages
without outgoing links is spread over all pages. Lineage is cut with a
reliable checkpoint every few steps, so a lost executor recomputes little.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.reports import referrer_domain
from logtide.sinks.tables import materialize


def referrer_edges(landed: DataFrame) -> DataFrame:
    """Weighted edges src -> dst between internal pages ("www." referrer domains)."""
    domain = referrer_domain(F.col("referrer"))
    path = F.regexp_extract(F.col("referrer"), r"://[^/?#]*([^?#]*)", 1)
    src = F.when(path == "", F.lit("/")).otherwise(path)
    dst = F.substring_index(F.col("req_url"), "?", 1)
    internal = (landed.where(F.col("referrer").contains("://") & domain.startswith("www.")
                             & F.col("req_url").isNotNull()))
    return internal.groupBy(src.alias("src"), dst.alias("dst")).agg(F.count("*").cast("double").alias("w"))


def page_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
              max_iterations: int = 300, steps_per_job: int = 5, links_per_task: int = 200_000) -> DataFrame:
    """node, rank: the stationary vector of the damped random walk over ``edges``.

    Teleports and the rank of pages without outgoing links are both spread
    evenly, so the stationary vector is proportional to the solution of
    y = u + d * M * y (u uniform, M the column-normalised link weights), which
    needs no global sum inside the iteration. ``steps_per_job`` iterations are
    chained lazily into one job; the result is checkpointed and compared with
    the previous one until the L1 change falls below ``tolerance``. The vector is
    normalised to sum to 1 at the end.

    Pages are numbered first. Links stay dealt out by their source and ranks by their page, in one
    task for ``links_per_task`` links, so a step shuffles one number per linked page and nothing else.
    """
    spark = edges.sparkSession
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = materialize(nodes.withColumn("id", F.monotonically_increasing_id()))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    tasks = -(-max(n, edges.count()) // links_per_task)
    out = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    links = (edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p"))
             .join(nodes.select(F.col("node").alias("src"), F.col("id").alias("from")), "src")
             .join(nodes.select(F.col("node").alias("dst"), F.col("id").alias("to")), "dst")
             .select("from", "to", "p").repartition(tasks, "from").cache())
    ids = nodes.select("id").repartition(tasks, "id").cache()
    reliable = spark.sparkContext.getCheckpointDir() is not None
    uniform = 1.0 / n

    def step(y):
        contrib = (links.join(y.withColumnRenamed("id", "from").hint("shuffle_hash"), "from")
                   .groupBy(F.col("to").alias("id")).agg(F.sum(F.col("y") * F.col("p")).alias("_c")))
        return ids.join(contrib.hint("shuffle_hash"), "id", "left").select(
            "id", (F.lit(uniform) + damping * F.coalesce("_c", F.lit(0.0))).alias("y"))

    # Adaptive re-planning of every stage costs more than it saves on these short iterative jobs, and
    # would deal the ranks anew; the session's settings are restored afterwards.
    fixed = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": str(tasks)}
    before = {name: spark.conf.get(name) for name in fixed}
    try:
        for name, value in fixed.items():
            spark.conf.set(name, value)
        y = _iterate(ids.withColumn("y", F.lit(uniform)), step, reliable, tolerance, max_iterations, steps_per_job)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    total = y.agg(F.sum("y")).first()[0]
    return nodes.join(y, "id").select("node", (F.col("y") / F.lit(total)).alias("rank"))


def _iterate(y, step, reliable, tolerance, max_iterations, steps_per_job):
    done = 0
    while done < max_iterations:
        new = y
        for _ in range(min(steps_per_job, max_iterations - done)):
            new = step(new)
        done += steps_per_job
        new = new.checkpoint() if reliable else new.cache()
        change = (new.join(y.withColumnRenamed("y", "_old").hint("shuffle_hash"), "id")
                  .agg(F.sum(F.abs(F.col("y") - F.col("_old")))).first()[0])
        y.unpersist()
        y = new
        if change < tolerance:
            return y
    raise RuntimeError(f"link ranks still change by {change:.2g} after {done} iterations")
