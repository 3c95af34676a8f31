"""Catalog of the sales tables and views for a source folder."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from starwright.operators.frames import row_counts
from starwright.operators.measures import Selection
from starwright.sales import cleaning, history, marts, star
from starwright.sales.feeds import ORDER_ITEMS, ORDERS
from starwright.sources.catalog import Catalog, stored_or_derived

# Clean orders maintained by the streaming job. Stored separately because `clean_orders` must stay
# consistent with its downstream tables.
CURRENT_ORDERS = "current_orders"


class Sales(Catalog):
    """The lineage of the sales warehouse, from staging to its two views."""

    subject = "sales"
    lineage = (
        ORDERS.staging_table,
        ORDER_ITEMS.staging_table,
        CURRENT_ORDERS,
        *star.TABLE_KEYS,
    )

    @stored_or_derived
    def stg_orders(self) -> DataFrame:
        return ORDERS.read_staged(self.spark, self.source)

    @stored_or_derived
    def stg_order_items(self) -> DataFrame:
        return ORDER_ITEMS.read_staged(self.spark, self.source)

    @stored_or_derived
    def clean_orders(self) -> DataFrame:
        if (
            CURRENT_ORDERS in self.warehouse
            and ORDERS.staging_table not in self.warehouse
        ):
            return self.current_orders
        return cleaning.clean_orders(self.stg_orders, self.settings.collated)

    @stored_or_derived
    def current_orders(self) -> DataFrame:
        return self.clean_orders

    @stored_or_derived
    def clean_order_items(self) -> DataFrame:
        return cleaning.clean_order_items(self.stg_order_items, self.settings.collated)

    @stored_or_derived
    def dim_customers(self) -> DataFrame:
        return star.dim_customers(self.clean_orders)

    @stored_or_derived
    def dim_products(self) -> DataFrame:
        return star.dim_products(self.clean_order_items, self.clean_orders)

    @stored_or_derived
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.clean_orders)

    @stored_or_derived
    def fact_sales(self) -> DataFrame:
        return star.fact_sales(self.clean_order_items, self.clean_orders)

    def orders_with_lines(self) -> DataFrame:
        """Return at least one row per order in the fact table, including `order_id` and `status`."""
        if "fact_sales" in self.warehouse:
            return self.fact_sales
        order_ids = self.clean_order_items.select("order_id").distinct()
        return self.clean_orders.join(order_ids, "order_id", "left_semi")

    @stored_or_derived
    def vw_sales_analysis(self) -> DataFrame:
        return self.lines(*marts.SALES_ANALYSIS_COLUMNS)

    def lines(
        self, *columns: str, selections: Mapping[str, Selection] | None = None
    ) -> DataFrame:
        """Return the line-level mart, joining only the dimensions required for `columns`.

        If `selections` is given, lines that match none of them may be filtered out.
        """
        if "vw_sales_analysis" in self.warehouse:
            return self.vw_sales_analysis
        is_stored = "fact_sales" in self.warehouse
        fact = (
            self.warehouse.read("fact_sales", hidden=True)
            if is_stored
            else self.fact_sales
        )
        return self.analysis_of(fact, columns, selections)

    def analysis_of(
        self,
        fact: DataFrame,
        columns: Collection[str] = (),
        selections: Mapping[str, Selection] | None = None,
    ) -> DataFrame:
        """Build the line-level mart from the given fact rows. See `lines`."""
        required_cols = {name.lower() for name in columns}
        return marts.sales_analysis(
            fact,
            self.dim_customers if required_cols & {*star.CUSTOMER_ATTRIBUTES} else None,
            self.dim_products if required_cols & {"product_name", "category"} else None,
            self.settings.void_statuses,
            selections,
        )

    @stored_or_derived
    def vw_customer_kpis(self) -> DataFrame:
        return marts.customer_kpis(
            self.clean_orders, self.fact_sales, self.settings.void_statuses
        )

    @stored_or_derived
    def customer_history(self) -> DataFrame:
        void_statuses = self.settings.void_statuses
        return history.customer_history(
            self.clean_orders, self.fact_sales, void_statuses
        )

    def star_sizes(self) -> DataFrame:
        """Return the row counts of the three dimensions and the fact table as a single row."""
        return row_counts(
            {
                "total_dim_customers": self.dim_customers,
                "total_dim_products": self.dim_products,
                "total_dim_date": self.dim_date,
                "total_fact_sales": self.fact_sales,
            }
        )

    def publish_views(self) -> dict[str, DataFrame]:
        """Register both marts as temporary views under their stable names."""
        views = {
            "vw_sales_analysis": self.vw_sales_analysis,
            "vw_customer_kpis": self.vw_customer_kpis,
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return views
