"""One name per table, whether it is stored or has to be derived from staging."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property, wraps
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession

from starwright.runtime import files, scratch
from starwright.sources.warehouse import Snapshot, Warehouse


class Catalog(ABC):
    """The tables of one subject area in a `source` folder.

    If a build has stored a warehouse in that folder, its tables are read as they are: the way to
    run many queries on large data. Otherwise each is a plan over the folder's staging tables.
    """

    subject: ClassVar[str]
    # The stored tables that the subject's views may read, directly or through others.
    lineage: ClassVar[tuple[str, ...]]

    def __init__(
        self, spark: SparkSession, source: str, warehouse: Snapshot | None = None
    ):
        self.spark = spark
        self.source = source
        self.warehouse = warehouse or self.open_warehouse(spark, source)
        self.settings = self.warehouse.settings

    @classmethod
    def stored_in(cls, warehouse: Snapshot) -> Self:
        """The tables of a warehouse that is already open."""
        return cls(warehouse.spark, warehouse.root, warehouse)

    @classmethod
    def open_warehouse(cls, spark: SparkSession, target: str | None) -> Warehouse:
        """This subject's warehouse in `target`, or in a scratch folder for a trial run.

        A trial warehouse ends with the application, so it registers no lasting views.
        """
        root = files.join(target or scratch.create_temp_folder(spark).path, cls.subject)
        return Warehouse(
            spark, root, spark.catalog.currentDatabase() if target else None
        )

    @abstractmethod
    def publish_views(self) -> dict[str, DataFrame]:
        """Make the subject's marts available to the session's SQL, and return them by name."""


def stored_or_derived(derive: Callable[..., DataFrame]) -> cached_property:
    """A catalog attribute: the stored table of that name, or else what the method returns."""

    @wraps(derive)
    def table(catalog: Catalog) -> DataFrame:
        name = derive.__name__
        return (
            catalog.warehouse.read(name)
            if name in catalog.warehouse
            else derive(catalog)
        )

    return cached_property(table)
