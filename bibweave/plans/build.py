"""The batch graph build as one lazily assembled bundle of DataFrames.

``GraphBuild`` wires the operators together: rows to records, records to
resources and links, enrichment against a crosswalk, flags and triples.
Every property is built once per bundle.  Tables that need no lookups are only
planned until a caller acts on them.  Enrichment and what follows it read the
records, the links, the best answers and the finds of both rounds several times, so
each of them is written once.

The build can extend an earlier graph: its resources and links then take part
in enrichment, flags and outputs like those of the new records.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibweave.functions import ids
from bibweave.operators import enrich, extend, graph, provenance, records, report, triples
from bibweave.operators.graph import LINK_COLUMNS
from bibweave.session import checkpoint

DEFAULT_BASE_IRI = "https://meta.example.org/"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class GraphBuild:
    """The build of ``rows`` (source_file, row_no, id, title).

    ``prior`` is an earlier graph's triple table to extend.  With
    ``numbered_ids``, identifiers that only enrichment found get the IRIs
    ``{base}id/1``, ``{base}id/2`` and so on, above the numbers in use.
    """

    rows: DataFrame
    crosswalk: DataFrame | None = None
    base_iri: str = DEFAULT_BASE_IRI
    classes: Sequence[str] = field(default=ids.REQUIRED_CLASSES)
    rows_unique: bool = False
    prior: DataFrame | None = None
    numbered_ids: bool = False
    keyless: DataFrame | None = field(default=None, init=False)
    _stored: set[str] = field(default_factory=set, init=False, repr=False)

    def __post_init__(self):
        graph.check_base_iri(self.base_iri)

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str, base_iri: str = DEFAULT_BASE_IRI, **kw):
        return cls(
            rows=read_table(spark, folder, "meta_rows").select("source_file", "row_no", "id", "title"),
            crosswalk=read_table(spark, folder, "id_crosswalk"),
            base_iri=base_iri,
            **kw,
        )

    @classmethod
    def from_records(cls, supplied: DataFrame, crosswalk: DataFrame | None = None, **kw):
        """A build of records that the caller made: source_file, row_no, omid, others (array), title.

        Records with a null or empty omid are left out and reported by ``errors``.
        """
        build = cls(rows=supplied, crosswalk=crosswalk, **kw)
        has_key = F.coalesce(F.col("omid") != "", F.lit(False))
        build.records = supplied.where(has_key).select("source_file", "row_no", "omid", "others", "title")
        build.keyless = supplied.where(~has_key)
        return build

    def shared(self) -> GraphBuild:
        """This build with its records, resources and enriched links written, for jobs that use several tables."""
        self.store("records")
        self.store("resources")
        if self.numbered_ids:
            self.store("enriched_links")
        else:
            self.enriched_links  # a union of tables that this writes
        return self

    def store(self, name: str) -> DataFrame:
        """Write the table ``name`` once; whatever is built from then on reads what was written."""
        if name not in self._stored:
            setattr(self, name, checkpoint(getattr(self, name)))
            self._stored.add(name)
        return getattr(self, name)

    # records ---------------------------------------------------------
    @cached_property
    def records(self) -> DataFrame:
        return records.record_extract(self.rows, deduplicate=not self.rows_unique)

    @cached_property
    def parsed(self) -> DataFrame:
        return records.identifier_parse(self.records)

    # resources and links -----------------------------------------------
    @cached_property
    def prior_resources(self) -> DataFrame:
        return provenance.prior_resources(self.prior)

    @cached_property
    def resources(self) -> DataFrame:
        new = graph.resource_build(self.records, self.base_iri)
        return new if self.prior is None else extend.merge_resources(self.prior_resources, new).drop("source")

    @cached_property
    def titles(self) -> DataFrame:
        return graph.title_default(self.resources)

    @cached_property
    def titled_resources(self) -> DataFrame:
        return graph.title_default(self.resources, keep=("br_iri", "omid", "raw_title", "n_records"))

    @cached_property
    def links(self) -> DataFrame:
        new = graph.identifier_link(self.records, self.base_iri, self.parsed)
        if self.prior is None:
            return new
        return enrich.add_links(provenance.prior_links(self.prior, self.prior_resources), new)

    def resource_keys(self) -> DataFrame:
        """br_iri of every resource, repeated if it has several records and the resources aren't written yet.

        Steps that group by resource anyway needn't wait for the resources to be built first.
        """
        if self.prior is not None or "resources" in self._stored:
            return self.resources.select("br_iri")
        return self.records.select(graph.resource_iri(self.base_iri, F.col("omid")).alias("br_iri"))

    @cached_property
    def flags_before(self) -> DataFrame:
        return graph.scheme_flags(self.resource_keys(), self.links, self.classes)

    # enrichment ----------------------------------------------------------
    def _need_crosswalk(self):
        if self.crosswalk is None:
            raise ValueError("enrichment needs a crosswalk")

    @cached_property
    def best(self) -> DataFrame:
        self._need_crosswalk()
        return enrich.best_answers(self.crosswalk, self.classes)

    @cached_property
    def by_title(self) -> DataFrame:
        self._need_crosswalk()
        self.store("records")
        links = self.store("links")
        self.store("best")
        return checkpoint(enrich.enrich_by_title(self.titles, links, self.crosswalk, self.base_iri, self.classes, self.best))

    @cached_property
    def held_after_title(self) -> DataFrame:
        found = self.by_title  # first, as this writes the links
        return self.links.select(*LINK_COLUMNS).unionByName(found)

    @cached_property
    def by_identifier(self) -> DataFrame:
        return checkpoint(
            enrich.enrich_by_identifier(self.held_after_title, self.crosswalk, self.base_iri, self.classes, self.best)
        )

    @cached_property
    def enriched_links(self) -> DataFrame:
        links = self.held_after_title.unionByName(self.by_identifier)
        if not self.numbered_ids:
            return links
        return extend.renumber_links(links, extend.identifier_sequence(links, self.base_iri))

    @cached_property
    def flags_after(self) -> DataFrame:
        links = self.enriched_links  # first, as this writes the records that the keys are read from
        return graph.scheme_flags(self.resource_keys(), links, self.classes)

    @cached_property
    def incomplete(self) -> DataFrame:
        return graph.incomplete_filter(self.flags_after, self.classes)

    # triples -------------------------------------------------------------
    @cached_property
    def triples(self) -> DataFrame:
        links = self.enriched_links
        if self.prior is None:
            return triples.graph_triples(self.titles, links)
        return triples.updated_graph(self.prior, self.titles, links)

    def flags(self, enriched: bool = True) -> DataFrame:
        return self.flags_after if enriched else self.flags_before

    def complete(self, enriched: bool = True):
        return graph.complete_col(self.classes)

    def missing(self):
        return graph.missing_of(self.classes)

    def errors(self) -> DataFrame:
        malformed = report.error_collect(self.parsed)
        return malformed if self.keyless is None else malformed.unionByName(report.missing_keys(self.keyless))

    def class_of(self, scheme_col="scheme"):
        return ids.class_or_name(F.col(scheme_col), self.classes)
