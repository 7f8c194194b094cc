"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.session import run_folder


def connected_components(links: DataFrame, job: str) -> DataFrame:
    """Give every linked vertex the smallest vertex that it can reach, as (vertex, component).

    ``links`` has two columns of the same type; direction, repeats and self-links do not matter,
    and rows with a NULL end are ignored. Each pass maps every vertex to the neighbour (or itself)
    that comes first, and replaces the links by those between the vertices reached. Passes take
    turns between the vertices' own order, which settles groups around their smallest vertex at
    once, and an order drawn anew, under which a constant share of the vertices disappears
    whatever the shape of the graph: long chains take few passes. One vertex with very many links
    only ever meets partial minima. Each pass is written below the shared work folder, which cuts
    the lineage and survives lost executors.
    """
    folder = run_folder(links.sparkSession, job)
    a, b = links.columns
    edges = links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"), F.col(a).isNull() | F.col(b).isNull())
    edges = _stored(edges.filter(~F.col(edges.columns[2])).select("a", "b").distinct(), f"{folder}/links")
    left, passes = edges.filter("a <> b"), []
    while not left.isEmpty():
        turn = len(passes)

        def order(vertex: str) -> Column:
            draw = F.xxhash64(F.lit(turn), vertex) if turn % 2 else F.lit(0)
            return F.struct(draw.cast("long").alias("draw"), F.col(vertex).alias("to"))

        ends = F.explode(F.array(F.struct(F.col("a").alias("v"), F.col("b").alias("w")), F.struct(F.col("b").alias("v"), F.col("a").alias("w"))))
        passes.append(_stored(left.select(ends.alias("e")).select("e.*").groupBy("v").agg(F.min(order("w")).alias("n"))
                              .select("v", F.least("n", order("v"))["to"].alias("to")), f"{folder}/pass{turn}"))
        reached = {c: passes[-1].select(F.col("v").alias(c), F.col("to").alias(f"to_{c}")) for c in ("a", "b")}
        left = _stored(left.join(reached["a"], "a").join(reached["b"], "b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                       .filter("a <> b").distinct(), f"{folder}/links{turn}")
    found = edges.select(F.explode(F.array("a", "b")).alias("vertex")).distinct().withColumn("root", F.col("vertex"))
    for step in passes:
        found = found.join(step, found["root"] == step["v"], "left").select("vertex", F.coalesce("to", "root").alias("root"))
    if len(passes) > 1:  # after one pass in their own order, roots are the smallest
        found = _stored(found, f"{folder}/roots")
        return found.join(found.groupBy("root").agg(F.min("vertex").alias("component")), "root").select("vertex", "component")
    return found.withColumnRenamed("root", "component")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
