"""Data access layer for job inputs and outputs."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.operators import gold, silver
from shelflake.sources import filesystem
from shelflake.sources.literals import create_literal_table
from shelflake.sources.schemas import (
    BRONZE,
    GOLD_PRICE_FEATURES,
    SILVER_PRODUCT,
    SILVER_REVIEW,
    SILVER_REVIEW_STATS,
    URL_QUEUE,
    TableSpec,
)
from shelflake.sources.scratch import create_scratch_folder
from shelflake.sources.tables import VersionedOutput, Table

log = logging.getLogger(__name__)


class Lake:
    """The raw tables in `source_dir`, overlaid with the job outputs in `output_dir`.

    Raw tables are read-only `<name>.parquet` files or folders. Without an `output_dir`, output is written
    to a scratch folder that exists for the lifetime of the Spark application.

    Silver and gold tables are read from the output if a job has materialized them, and are otherwise derived
    from bronze on demand. Their accessors take the columns to select in addition to the key (default: all), so
    that a derivation parses and shuffles only what it needs. They log a warning when a stored table is older
    than the latest bronze file.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.output_dir = output_dir or create_scratch_folder(spark, "output")
        self._folders: dict[str, VersionedOutput] = {}

    def source_path(self, spec: TableSpec) -> str:
        return f"{self.source_dir}/{spec.name}.parquet"

    def has_source(self, spec: TableSpec) -> bool:
        return filesystem.exists(self.spark, self.source_path(spec))

    def source(self, spec: TableSpec) -> DataFrame:
        """Read a raw table. Schema columns missing from its files are null."""
        return self.spark.read.schema(spec.ddl).parquet(self.source_path(spec))

    def source_or_empty(self, spec: TableSpec) -> DataFrame:
        """Read a raw table, or return an empty DataFrame if it does not exist yet, as in a new lake."""
        return (
            self.source(spec)
            if self.has_source(spec)
            else create_literal_table(self.spark, [], spec.ddl)
        )

    def folder(self, name: str) -> VersionedOutput:
        """Return the versioned output for the named table, export or model."""
        folder = VersionedOutput(
            self.spark, f"{self.output_dir}/{name}", only_grows=name == BRONZE.name
        )
        return self._folders.setdefault(name, folder)

    def table(self, spec: TableSpec) -> Table:
        """Return the output table for `spec`, whether or not it has been written yet."""
        return Table(self.folder(spec.name), spec)

    def is_stored(self, *specs: TableSpec) -> bool:
        """Check whether all the given tables exist in the output."""
        return all(self.table(spec).exists() for spec in specs)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named output table and return the stored rows."""
        return self.folder(name).write(df)

    def published(self, name: str) -> DataFrame:
        """Read the latest version that `publish` wrote under `name`."""
        return self.spark.read.parquet(self.folder(name).latest())

    def publish_once(self, name: str, df: DataFrame) -> DataFrame:
        """Publish `df` only if the named output does not exist yet, and return the stored rows."""
        return (
            self.published(name)
            if self.folder(name).current()
            else self.publish(name, df)
        )

    def queue(self) -> DataFrame:
        """Read the latest stored queue, falling back to the source queue. Empty if neither exists."""
        return (
            self.table(URL_QUEUE).read()
            if self.is_stored(URL_QUEUE)
            else self.source_or_empty(URL_QUEUE)
        )

    def stored_queue(self) -> Table:
        """Return the queue table for appending, initializing it from the source queue if needed."""
        table = self.table(URL_QUEUE)
        if not table.exists():
            table.replace(self.queue())
        return table

    def bronze(self) -> DataFrame:
        """Return the union of the source responses, read in place, and any appended responses."""
        if not self.is_stored(BRONZE):
            return self.source(BRONZE)
        return self.source_or_empty(BRONZE).unionByName(self.table(BRONZE).read())

    def last_response_id(self) -> int:
        """Return the maximum id in bronze, or 0 if there are no responses."""
        responses = (
            self.bronze() if self.has_source(BRONZE) else self.table(BRONZE).read()
        )
        return responses.agg(F.max("id")).first()[0] or 0

    def products(self, *columns: str) -> DataFrame:
        """Return silver products, one row per product."""
        return self._layer(
            SILVER_PRODUCT, columns, lambda names: silver.products(self.bronze(), names)
        )

    def review_stats(self, *columns: str) -> DataFrame:
        """Return silver review statistics, one row per product."""
        return self._layer(
            SILVER_REVIEW_STATS,
            columns,
            lambda names: silver.review_stats(self.bronze(), names),
        )

    def reviews(self, *columns: str) -> DataFrame:
        """Return silver reviews, one row per review."""
        return self._layer(
            SILVER_REVIEW, columns, lambda names: silver.reviews(self.bronze(), names)
        )

    def price_features(self, *columns: str) -> DataFrame:
        """Return the gold feature table, one row per product that has a positive price and a section."""
        return self._layer(GOLD_PRICE_FEATURES, columns, self._derive_price_features)

    def stored_price_features(self) -> DataFrame:
        """Return the feature table, materializing it first if needed. Intended for jobs that read it repeatedly."""
        table = self.table(GOLD_PRICE_FEATURES)
        features = self.price_features()
        return features if table.exists() else table.replace(features)

    def create_views(self) -> None:
        """Register the queue, bronze, silver and feature tables as temp views under their table names."""
        readers = (
            (URL_QUEUE, self.queue),
            (BRONZE, self.bronze),
            (SILVER_PRODUCT, self.products),
            (SILVER_REVIEW_STATS, self.review_stats),
            (SILVER_REVIEW, self.reviews),
            (GOLD_PRICE_FEATURES, self.price_features),
        )
        for spec, read in readers:
            read().createOrReplaceTempView(spec.name)

    def _derive_price_features(self, columns: Sequence[str]) -> DataFrame:
        stats_columns = [name for name in columns if name in gold.STATS_FEATURES]
        products = self.products(
            *gold.ELIGIBILITY_COLUMNS,
            *(name for name in columns if name not in stats_columns),
        )
        if not stats_columns:
            return gold.filter_eligible_products(products)
        return gold.price_features(products, self.review_stats(*stats_columns))

    def _layer(
        self,
        spec: TableSpec,
        columns: Sequence[str],
        derive: Callable[[Sequence[str]], DataFrame],
    ) -> DataFrame:
        selected_columns = (
            list(dict.fromkeys((*spec.key, *columns))) if columns else spec.data_columns
        )
        if not self.is_stored(spec):
            return derive(selected_columns).select(*selected_columns)
        if self._bronze_written_at() > self.folder(spec.name).written_at():
            log.warning(
                "Bronze has changed since %s was stored. Run crawl_to_gold to bring it up to date.",
                spec.name,
            )
        return self.table(spec).read(selected_columns)

    def _bronze_written_at(self) -> int:
        source_mtime = (
            filesystem.last_modified(self.spark, self.source_path(BRONZE))
            if self.has_source(BRONZE)
            else 0
        )
        return max(
            source_mtime,
            self.folder(BRONZE.name).written_at() if self.is_stored(BRONZE) else 0,
        )
