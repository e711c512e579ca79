"""Provider communities: institutional providers linked by shared patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.operators.graph import bipartite_components
from medlake.plans.gold import provider_rows
from medlake.sources import bronze


def provider_components(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """Per provider: the smallest provider number of its community and the
    community's size. Two providers are linked when a patient has a row with each."""
    edges = provider_rows(inpatient, outpatient).select("prvdr_num", "desynpuf_id")
    comp = bipartite_components(edges, "prvdr_num", "desynpuf_id")
    sizes = comp.groupBy("component").agg(F.count("*").alias("component_size"))
    return comp.join(sizes, "component").select(
        "prvdr_num", F.col("component").alias("component_id"), "component_size"
    )


def provider_patient_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider_components(bronze(spark, data_dir, "inpatient"), bronze(spark, data_dir, "outpatient"))
