"""Connected components and what builds on them, on graphs with known answers."""

import random

from pyspark.sql import functions as F

from bibweave.operators import audit, triples
from bibweave.operators.components import connected_components


def test_components_equal_a_union_of_sets(spark):
    r = random.Random(3)
    edges = [(r.randrange(300), r.randrange(300)) for _ in range(170)] + [(5, None), (None, None), (400, 400)]
    group = {}
    for a, b in edges[:170]:
        if a != b:
            both = group.get(a, {a}) | group.get(b, {b})
            group.update(dict.fromkeys(both, both))
    got = {x.node: x.component for x in connected_components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert got == {n: min(g) for n, g in group.items()}


def test_components_of_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a int, b int")).count() == 0


def test_a_chain_of_300_resources_is_one_cluster(spark):
    links = spark.range(300).select(
        F.format_string("br/%04d", "id").alias("br_iri"), F.lit("doi").alias("scheme"), F.explode(F.array("id", F.col("id") + 1).cast("array<string>")).alias("literal")
    )
    got = audit.identifier_clusters(links).collect()
    assert len(got) == 300 and {(r.cluster, r.cluster_size) for r in got} == {("br/0000", 300)}
