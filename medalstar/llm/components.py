"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalstar.session import checkpoint_root


def linked_components(links: DataFrame) -> DataFrame:
    """Name the component of every node that has a link: ``(node, root)``.

    ``links`` has two columns of one type, the ends of undirected links.  In each round
    every node is folded into its smallest neighbour and the links are redrawn between
    what is left, until none remain.  A round is two shuffled joins on a shrinking table;
    nothing is gathered outside Spark's tasks.  Rows with a null end are ignored.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    edges = links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    edges = edges.where("a <> b").distinct().checkpoint()
    folds = []
    while not edges.isEmpty():
        ends = edges.select("a", "b").unionAll(edges.select("b", "a"))
        fold = ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
        fold = fold.select("node", F.least("node", "near").alias("root")).checkpoint()
        folds.append(fold)
        edges = (
            edges.join(fold.select(F.col("node").alias("a"), F.col("root").alias("root_a")), "a")
            .join(fold.select(F.col("node").alias("b"), F.col("root").alias("root_b")), "b")
            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
    if not folds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    labels = folds[0]
    for fold in folds[1:]:
        later = fold.select(F.col("node").alias("root"), F.col("root").alias("later"))
        labels = labels.join(later, "root", "left").select("node", F.coalesce("later", "root").alias("root"))
    return labels
