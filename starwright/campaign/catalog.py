"""Catalog of the campaign tables and views in a source directory."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame

from starwright.campaign import cleaning, marts, star
from starwright.campaign.feeds import CONTACTS
from starwright.operators.frames import with_pushdown_barrier, row_counts
from starwright.runtime.parallel import parallel_map
from starwright.sources.catalog import Catalog, stored_or_derived

# Published view names for the two marts.
CALLS_VIEW = "vw_analisis_campanas"
SEGMENTS_VIEW = "vw_kpis_clientes"


class Campaign(Catalog):
    """The lineage of the campaign warehouse, from staging to its two views."""

    subject = "campaign"
    lineage = (CONTACTS.staging_table, *star.KEYS)

    @stored_or_derived
    def stg_contacts(self) -> DataFrame:
        return CONTACTS.read_staged(self.spark, self.source)

    @stored_or_derived
    def clean_contacts(self) -> DataFrame:
        return cleaning.clean_contacts(
            self.stg_contacts, collated=self.settings.collated
        )

    @cached_property
    def contacts(self) -> DataFrame:
        """Cleaned calls with `call_order` in place of the ID, for queries that don't output IDs."""
        if "clean_contacts" in self.warehouse:
            return self.clean_contacts.withColumnRenamed("contacto_id", "call_order")
        return cleaning.clean_contacts_without_ids(
            self.stg_contacts, self.settings.collated
        )

    def dimension(self, name: str) -> DataFrame:
        """Return a combination dimension. Exact duplicates add no rows, so dedup can be skipped."""
        if name in self.warehouse:
            return self.warehouse.read(name)
        if self.settings.collated:
            return star.dimension(name, collated=True).build(self.contacts)
        return star.DIMENSIONS[name].build(
            cleaning.cast_and_clean_contacts(self.stg_contacts)
        )

    @stored_or_derived
    def dim_month(self) -> DataFrame:
        return star.dim_month(self.spark)

    @cached_property
    def dimensions(self) -> dict[str, DataFrame]:
        """All three combination dimensions, keyed by table name."""
        if "fact_contacts" in self.warehouse:
            return {name: self.warehouse.read(name) for name in star.DIMENSIONS}
        contacts = self.clean_contacts
        collated = self.settings.collated
        return parallel_map(
            self.spark,
            star.DIMENSIONS,
            lambda name: star.dimension(name, collated).build(contacts),
        )

    @stored_or_derived
    def fact_contacts(self) -> DataFrame:
        return star.fact_contacts(
            self.clean_contacts, self.dimensions, self.settings.collated
        )

    @cached_property
    def vw_campaign_analysis(self) -> DataFrame:
        if (stored_mart := self._stored_mart(star.DIMENSIONS)) is not None:
            return stored_mart
        return marts.build_analysis_mart_from_contacts(self.clean_contacts)

    def _stored_mart(self, dimension_names: Collection[str]) -> DataFrame | None:
        if CALLS_VIEW in self.warehouse:
            return self.warehouse.read(CALLS_VIEW)
        if "fact_contacts" in self.warehouse:
            dimensions = {name: self.warehouse.read(name) for name in dimension_names}
            return marts.build_analysis_mart_from_star(self.fact_contacts, dimensions)
        return None

    def calls_with(self, *columns: str) -> DataFrame:
        """Return the call-level mart with only the dimensions required for `columns`.

        Intended for queries that don't output IDs: `call_order` replaces `contacto_id`.
        """
        requested_cols = {name.lower() for name in columns}
        required_dims = [
            name
            for name in star.DIMENSIONS
            if requested_cols & star.dimension_columns(name)
        ]
        if (stored_mart := self._stored_mart(required_dims)) is not None:
            return stored_mart.withColumnRenamed("contacto_id", "call_order")
        # Requested columns skip the pushdown barrier so filters on them run before deduplication.
        barrier_cols = [
            name for name in ("edad", *star.INDICATORS) if name not in requested_cols
        ]
        contacts = (
            with_pushdown_barrier(self.contacts, barrier_cols)
            if barrier_cols
            else self.contacts
        )
        unused_cols = set().union(
            *map(star.dimension_columns, star.DIMENSIONS.keys() - required_dims)
        )
        return marts.build_analysis_mart_from_contacts(contacts, "call_order").drop(
            *unused_cols
        )

    @cached_property
    def calls(self) -> DataFrame:
        """The result of `calls_with` with all dimensions included."""
        return self.calls_with(*(dim.attributes[0] for dim in star.DIMENSIONS.values()))

    @cached_property
    def vw_profile_kpis(self) -> DataFrame:
        if SEGMENTS_VIEW in self.warehouse:
            return self.warehouse.read(SEGMENTS_VIEW)
        return marts.build_profile_kpis(self.calls_with(*marts.SEGMENT_COLUMNS))

    def star_sizes(self) -> DataFrame:
        """Return the row counts of the four dimensions, fact table and clean table as one row."""
        return row_counts(
            {
                "filas_dim_cliente": self.dimensions["dim_client_profile"],
                "filas_dim_campana": self.dimensions["dim_campaign"],
                "filas_dim_contexto": self.dimensions["dim_economic_context"],
                "filas_dim_fecha": self.dim_month,
                "filas_fact": self.fact_contacts,
                "filas_clean": self.clean_contacts,
            }
        )

    def publish_views(self) -> dict[str, DataFrame]:
        """Register both marts as temporary views under their stable names."""
        calls = self.vw_campaign_analysis
        # Without a stored star schema, reuse the calls already cleaned during ID assignment.
        is_stored = "fact_contacts" in self.warehouse or SEGMENTS_VIEW in self.warehouse
        segments = (
            self.vw_profile_kpis if is_stored else marts.build_profile_kpis(calls)
        )
        views = {CALLS_VIEW: calls, SEGMENTS_VIEW: segments}
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return views
