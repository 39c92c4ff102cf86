"""Sets of published tables: one small file names the folders that hold each table of a set.

A job writes all its tables first and the set's file last, in one rename. Readers take every table
from the newest set, so they never see a table of a run that is under way or was stopped. A table may
lie in several folders; a later set can keep those that did not change.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lapis.sources.storage import list_names, read_text, write_text

FOLDER = "_sets"


@dataclass
class TableSet:
    """The folders below ``root`` of each table, the tables' schemas, and what the writer noted."""

    root: str
    folders: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, T.StructType] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def add(self, name: str, schema: T.StructType, *paths: str) -> None:
        """Put a table into the set; its folders are given by full path."""
        outside = [p for p in paths if not p.startswith(f"{self.root}/")]
        if outside:
            raise ValueError(f"{outside[0]} does not lie in {self.root}")
        self.folders[name] = [p.removeprefix(f"{self.root}/") for p in paths]
        self.schemas[name] = schema

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """A table of the set; one without folders is empty."""
        schema = self.schemas[name]
        if not self.folders[name]:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*(f"{self.root}/{p}" for p in self.folders[name])).select(*schema.fieldNames())


def commit_set(spark: SparkSession, tables: TableSet) -> None:
    """Make a set the one that readers see from now on."""
    name = f"s{time.time_ns():020d}-{uuid.uuid4().hex[:8]}.json"
    written = {n: {"folders": tables.folders[n], "schema": tables.schemas[n].jsonValue()} for n in tables.folders}
    text = json.dumps({"tables": written, "notes": tables.notes})
    write_text(spark, f"{tables.root}/{FOLDER}", name, text)


def current_set(spark: SparkSession, root: str) -> TableSet | None:
    """The newest set below ``root``, or None if there never was a complete one."""
    root = root.rstrip("/")
    names = [n for n in list_names(spark, f"{root}/{FOLDER}") if n.startswith("s") and n.endswith(".json")]
    if not names:
        return None
    found = json.loads(read_text(spark, f"{root}/{FOLDER}/{max(names)}"))
    tables: Mapping = found["tables"]
    return TableSet(
        root, {n: t["folders"] for n, t in tables.items()}, {n: T.StructType.fromJson(t["schema"]) for n, t in tables.items()}, found["notes"],
    )
