"""PCA tab: components, loadings, biplot arrows and scores of a named feature set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phiscope.operators import pca
from phiscope.operators.cleaning import complete_rows
from phiscope.sources.tables import FEATURE_SETS, measurements


def components(spark: SparkSession, base_dir: str, set_name: str = "Size") -> DataFrame:
    """Eigenvalues (descending) and sign-fixed eigenvector entries per component."""
    model = pca.fit(measurements(spark, base_dir), FEATURE_SETS[set_name])
    return spark.createDataFrame(pca.components(model),
                                 "component int, feature string, eigenvalue double, entry double")


def loadings(spark: SparkSession, base_dir: str, set_name: str = "Size") -> DataFrame:
    """Loadings of components 1 and 2 and the scaled biplot arrows."""
    m = measurements(spark, base_dir)
    model = pca.fit(m, FEATURE_SETS[set_name])
    return spark.createDataFrame(pca.loadings(m, model),
                                 "feature string, component int, loading double, vector double")


def report(spark: SparkSession, base_dir: str, set_name: str = "Size") -> DataFrame:
    """Long form: eigenvalues, loadings, vectors and per-row scores on components 1 and 2."""
    m = measurements(spark, base_dir)
    cols = FEATURE_SETS[set_name]
    model = pca.fit(m, cols)
    small = [("eigenvalue", k + 1, None, None, lam) for k, lam in enumerate(model["values"])]
    for feature, comp, load, vec in pca.loadings(m, model):
        small += [("loading", comp, feature, None, load), ("vector", comp, feature, None, vec)]
    schema = "kind string, component int, feature string, id bigint, value double"
    head = spark.createDataFrame(small, schema)
    scores = m.where(complete_rows(cols)).select("id", F.explode(F.array(
        F.struct(F.lit(1).alias("component"), pca.score(model, 0).alias("value")),
        F.struct(F.lit(2).alias("component"), pca.score(model, 1).alias("value")))).alias("s"))
    scores = scores.select(F.lit("score").alias("kind"), F.col("s.component").alias("component"),
                           F.lit(None).cast("string").alias("feature"), "id", F.col("s.value").alias("value"))
    return head.unionByName(scores)
