"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import run_folder


#: Spark's setting to remove shuffle files at the end of a query.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, as a table under the shared checkpoint folder.

    A checkpointed DataFrame would carry on what Spark infers about its order
    and columns; over many rounds of joins that grows until planning takes
    longer than the work.  A table that is read again starts afresh.
    Nothing needs the shuffled rows once the table is there, so Spark removes them
    at once and not when the driver next collects garbage.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, "corpus")
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


#: Folders that ``stored`` made in this process, by the table read from each.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``stored`` returned and that nothing reads any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``src, dst``).

    ``component`` is the smallest node reachable.  Nodes without an edge to
    another node, and null nodes, are not listed.

    Contraction: in each round every node joins its lowest neighbour, if lower
    than itself, and the edges are rewritten to the chosen nodes.  Every other
    round compares the nodes themselves, which ends stars around a low node at
    once; the rounds between compare fresh hashes and remove a constant share of
    the nodes whatever the shape of the graph, so long chains take few rounds.
    Hubs only enter aggregations that combine before the shuffle and joins that
    Spark can split.
    The edges and choices of a round are stored, so a lost executor does
    not replay earlier rounds.
    """
    a, b = F.col("src"), F.col("dst")
    one_way = edges.select(a, b).where(a != b)
    edges = stored(one_way.union(one_way.select(b.alias("src"), a.alias("dst"))).distinct())
    choices: list[DataFrame] = []
    while not edges.isEmpty():
        salt = F.lit(len(choices))
        rank = (lambda node: node) if len(choices) % 2 == 0 else (lambda node: F.xxhash64(salt, node))
        lowest = F.min(F.struct(rank(b).alias("rank"), b.alias("node"))).alias("low")
        choice = stored(
            edges.groupBy(a)
            .agg(lowest)
            .select(
                a.alias("node"),
                F.when(F.col("low.rank") < rank(a), F.col("low.node")).otherwise(a).alias("chosen"),
            )
        )
        choices.append(choice)
        from_src = choice.select(F.col("node").alias("src"), F.col("chosen").alias("new_src"))
        from_dst = choice.select(F.col("node").alias("dst"), F.col("chosen").alias("new_dst"))
        edges = stored(
            edges.join(from_src, "src")
            .join(from_dst, "dst")
            .where(F.col("new_src") != F.col("new_dst"))
            .select(F.col("new_src").alias("src"), F.col("new_dst").alias("dst"))
            .distinct()
        )
    if not choices:
        return edges.select(a.alias("node"), a.alias("component"))
    final = choices.pop()
    while choices:  # from the smallest round back to the first
        later = final.select(F.col("node").alias("chosen"), F.col("chosen").alias("last"))
        final = (
            choices.pop()
            .join(later, "chosen", "left")
            .select("node", F.coalesce("last", "chosen").alias("chosen"))
        )
    final = stored(final)
    smallest = final.groupBy("chosen").agg(F.min("node").alias("component"))
    return final.join(smallest, "chosen").select("node", "component")
