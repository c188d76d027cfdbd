"""Taking the records of files back out of an enriched graph.

Only resources that a withdrawn file names are built and looked up again, from the records
that other files have of them.  All others stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibweave.functions import ids
from bibweave.operators import enrich, graph
from bibweave.operators.graph import LINK_COLUMNS
from bibweave.session import checkpoint


def withdraw_files(
    titles: DataFrame,
    links: DataFrame,
    records: DataFrame,
    files: DataFrame,
    crosswalk: DataFrame,
    base_iri: str,
    classes: Sequence[str] = ids.REQUIRED_CLASSES,
) -> tuple[DataFrame, DataFrame]:
    """Titles and enriched links without what only ``files`` (source_file) said.

    ``titles`` (br_iri, title, title_defaulted) and ``links`` are the graph so far, and
    ``records`` all records that it was built from.  The result equals a build of the
    records of all other files, so withdrawing the same files again changes nothing.
    """
    named = records.withColumn("br_iri", graph.resource_iri(base_iri, F.col("omid")))
    names = files.select("source_file").distinct()
    touched = checkpoint(named.join(names, "source_file", "left_semi").select("br_iri").distinct())
    left = checkpoint(named.join(touched, "br_iri", "left_semi").join(names, "source_file", "left_anti").select(*records.columns))
    new_titles = graph.title_default(graph.resource_build(left, base_iri))
    _, _, new_links = enrich.enrich(new_titles, graph.identifier_link(left, base_iri), crosswalk, base_iri, classes)
    kept_titles = titles.join(touched, "br_iri", "left_anti").select(*new_titles.columns)
    kept_links = links.join(touched, "br_iri", "left_anti").select(*LINK_COLUMNS)
    return kept_titles.unionByName(new_titles), kept_links.unionByName(new_links.select(*LINK_COLUMNS))
