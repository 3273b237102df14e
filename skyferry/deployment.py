"""A migration's lasting places and settings, as described in a TOML file; ``examples/migration.toml`` shows one."""

import os
import tomllib
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from skyferry.catalogs import Catalogs
from skyferry.functions.names import FileKind
from skyferry.settings import Settings
from skyferry.sources.archive import Archive, Source
from skyferry.sources.catalog_files import read_catalogs
from skyferry.sources.database import Database, DatabaseSource
from skyferry.sources.store import FactStore, Reports
from skyferry.sources.text_reader import TextFolder


class Deployment:
    """Migration resources, initialized lazily so the config file can omit any that its jobs do not use."""

    def __init__(self, spark: SparkSession, config_path: str):
        self.spark = spark
        self.config = tomllib.loads(Path(config_path).read_text(encoding="utf-8"))
        self.settings = Settings(**self.config.get("settings", {}))
        self.reports = Reports(self.config["reports"])

    @cached_property
    def catalogs(self) -> Catalogs:
        return read_catalogs(self.spark, self.config["catalogs"])

    @cached_property
    def source(self) -> Source:
        source_config = self.config["source"]
        if "folder" in source_config:
            return Archive(self.spark, source_config["folder"]).source
        return DatabaseSource(
            self._database(source_config),
            source_config["dictionary_query"],
            source_config.get("owner"),
        )

    @cached_property
    def store(self) -> FactStore:
        return FactStore(self.spark, self.config["store"])

    @cached_property
    def target_database(self) -> Database:
        return self._database(self.config["target_database"])

    @cached_property
    def load_files(self) -> TextFolder:
        return TextFolder(self.spark, self.config["load_files"], FileKind.LOAD)

    def spools(self, batch: str = "") -> TextFolder:
        """Return the spool directory for ``batch``, or for all batches by default."""
        return TextFolder(
            self.spark, f"{self.config['spools']}/{batch}", FileKind.SPOOL
        )

    def _database(self, db_config: Mapping[str, Any]) -> Database:
        """Build a Database, expanding environment variables in its options to keep passwords out of the config."""
        options = {
            name: os.path.expandvars(str(value))
            for name, value in db_config.get("options", {}).items()
        }
        return Database(
            self.spark,
            db_config["url"],
            options,
            db_config.get("connections", Database.connections),
        )
