"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeline.sources.tables import fresh_path


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it is connected to: columns ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b`` of one type. Every round links each node's larger neighbours, then its smaller
    ones, to the smallest node around it, until nothing changes. The number of rounds grows with the logarithm of the
    longest path. Each round is written to the shared folder.
    """
    spark = links.sparkSession
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        path = fresh_path(spark, "components")
        pairs.write.parquet(path)
        pairs = spark.read.schema(pairs.schema).parquet(path)
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
        before = now
        around = pairs.union(pairs.select("b", "a"))
        least = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        pairs = large.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(least).distinct()
