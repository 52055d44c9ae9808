"""Configuration for the four-step workflow."""

import os
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

from larder.operators.kmeans import CLUSTER_COUNT, SEED
from larder.schemas import FEATURES
from larder.sources.database import Database, DatabaseTable
from larder.sources.retry import Retry
from larder.sources.tables import ExternalTable, BucketedTable, Table

_CREDENTIAL_ENV_VARS = {
    "user": "LARDER_DATABASE_USER",
    "password": "LARDER_DATABASE_PASSWORD",
}


@dataclass(frozen=True)
class Config:
    """Table locations and processing options for the workflow steps.

    `warehouse` is a directory or a database. A table name containing a slash is treated as the path
    of an external, read-only Parquet table. `exports` is the path of the CSV files to seed from;
    with `infer_types`, column names come from the header and types are inferred from the data.
    `journal` is the directory that records each run's steps and model. It defaults to a
    subdirectory of a file-based warehouse.
    """

    warehouse: str | Database
    exports: str | None = None
    infer_types: bool = False
    journal: str | None = None
    raw_table: str = "products_raw"
    features_table: str = "products_features"
    predictions_table: str = "products_predictions"
    clustered_table: str = "products_clustered"
    segments: int | None = None
    features: Sequence[str] = FEATURES
    complete_rows_only: bool = True
    clusters: int = CLUSTER_COUNT
    random_seed: int = SEED
    seed_retry: Retry = Retry(attempts=5, pause_seconds=15)
    load_retry: Retry = Retry(attempts=6, pause_seconds=15)

    def __post_init__(self):
        if self.clusters < 1 or not self.features:
            raise ValueError("need at least one cluster and one feature")

    @classmethod
    def from_toml(cls, text: str, env: Mapping[str, str] = os.environ) -> "Config":
        """Parse a TOML config whose keys match the field names.

        A JDBC warehouse also accepts `connections`, a `driver` class name, and a table of extra
        connection `properties`. Credentials are not stored in the file. They are read from the
        environment variables LARDER_DATABASE_USER and LARDER_DATABASE_PASSWORD.
        """
        settings = tomllib.loads(text)
        if "warehouse" not in settings:
            raise ValueError("the setting 'warehouse' is required")
        if settings["warehouse"].startswith("jdbc:"):
            credentials = {
                key: env[name]
                for key, name in _CREDENTIAL_ENV_VARS.items()
                if name in env
            }
            connections = settings.pop("connections", Database.connections)
            properties = {
                key: str(value).lower() if isinstance(value, bool) else str(value)
                for key, value in settings.pop("properties", {}).items()
            }
            if "driver" in settings:
                properties["driver"] = settings.pop("driver")
            settings["warehouse"] = Database(
                settings["warehouse"], properties | credentials, connections
            )
        if unknown_keys := settings.keys() - {field.name for field in fields(cls)}:
            raise ValueError(f"unknown settings: {', '.join(sorted(unknown_keys))}")
        for name in settings.keys() & {"seed_retry", "load_retry"}:
            settings[name] = Retry(**settings[name])
        return cls(**settings)

    @property
    def table_names(self) -> dict[str, str]:
        """The output table name for each step, in execution order."""
        return {
            "seed": self.raw_table,
            "extract": self.features_table,
            "model": self.predictions_table,
            "load": self.clustered_table,
        }

    def table(self, spark: SparkSession, name: str) -> Table:
        if "/" in name:
            return ExternalTable(spark, name)
        if isinstance(self.warehouse, Database):
            return DatabaseTable(spark, self.warehouse, name)
        return BucketedTable(spark, f"{self.warehouse}/{name}", self.segments)

    @property
    def has_journal(self) -> bool:
        return self.journal is not None or not isinstance(self.warehouse, Database)

    def journal_folder(self) -> str:
        if not self.has_journal:
            raise ValueError("a workflow on a database needs the setting 'journal'")
        return self.journal or f"{self.warehouse}/_journal"
