"""Incremental maintenance of stored resource and link tables.

Each store keeps, in one committed version, the merged table and the list of
source files it has absorbed.  Applying a batch first drops records from
files already absorbed, so applying the same batch twice changes nothing,
and a failed run leaves the previous version in force.  A batch reads and
writes only the parts of the tables that its resources fall into.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibweave.functions import ids
from bibweave.operators import extend, graph
from bibweave.operators.graph import LINK_COLUMNS
from bibweave.session import checkpoint
from bibweave.sources.ledger import folder_month
from bibweave.sources.tables import Store

LINK_SCHEMA = "br_iri string, id_iri string, scheme string, literal string, origin string"
FILES = "files"
TABLES = {
    "resources": ("br_iri", extend.RESOURCE_STATE_SCHEMA),
    "links": ("br_iri", LINK_SCHEMA),
    FILES: ("source_file", extend.APPLIED_FILES_SCHEMA),
}


def open_store(spark: SparkSession, store: str) -> Store:
    return Store(spark, store, TABLES)


def _commit(store: Store, table: str, rows: DataFrame, parts: list[int], files: DataFrame) -> int:
    """Write the changed parts of a table together with the files that it has absorbed now."""
    touched = store.parts_of(files)
    absorbed = store.read(FILES, touched).unionByName(files).distinct()
    return store.commit({table: (rows, parts), FILES: (absorbed, touched)})


def stored_resources(spark: SparkSession, store: str) -> DataFrame:
    """The newest merged resource state: br_iri, omid, raw_title, title_pos, n_records."""
    return open_store(spark, store).read("resources")


def apply_resource_batch(spark: SparkSession, store: str, batch_records: DataFrame, base_iri: str) -> int:
    """Merge the records of not yet absorbed files into the resource store; returns the new version."""
    now = open_store(spark, store)
    fresh = checkpoint(extend.unapplied(batch_records, now.read(FILES)))
    batch = checkpoint(extend.resource_state(fresh, base_iri))
    parts = now.parts_of(batch.select("br_iri"))
    merged = extend.merge_resource_state(now.read("resources", parts), batch)
    return _commit(now, "resources", merged, parts, fresh.select("source_file").distinct())


def stored_links(spark: SparkSession, store: str) -> DataFrame:
    return open_store(spark, store).read("links")


def apply_link_batch(
    spark: SparkSession,
    store: str,
    batch_records: DataFrame,
    titles_after: DataFrame,
    crosswalk: DataFrame,
    base_iri: str,
    classes: Sequence[str] = ids.REQUIRED_CLASSES,
) -> int:
    """Merge a batch's input links and newly found links into the link store; returns the new version."""
    now = open_store(spark, store)
    fresh = checkpoint(extend.unapplied(batch_records, now.read(FILES)))
    parts = now.parts_of(fresh.select(graph.resource_iri(base_iri, F.col("omid")).alias("br_iri")))
    merged = extend.upsert_links(now.read("links", parts), fresh, titles_after, crosswalk, base_iri, classes)
    return _commit(now, "links", merged, parts, fresh.select("source_file").distinct())


def seed_links(spark: SparkSession, store: str, links: DataFrame, records: DataFrame) -> int:
    """First version of a link store: an existing link table and the files behind it."""
    now = open_store(spark, store)
    return _commit(now, "links", links.select(*LINK_COLUMNS), list(range(now.parts)), records.select("source_file").distinct())


def folder_month_before(month: str):
    """True for records whose ``dump-YYYY-MM`` folder month sorts before ``month``."""
    return F.coalesce(folder_month(F.col("source_file")) < F.lit(month), F.lit(False))


def resource_table(state: DataFrame) -> DataFrame:
    return state.select("br_iri", "omid", "raw_title", "n_records")
