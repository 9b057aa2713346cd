"""Reading the input tables against their declared schemas.

Every job takes a *location* (a folder holding one ``<table>.parquet`` dataset per input, or a
catalog database) and reads only the columns it selects; Catalyst prunes the rest at the scan and
pushes the date and key filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from caseaudit.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` when ``found`` lacks or retypes a declared column."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(
    spark: SparkSession, location: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read one input table and conform it to its declared schema.

    The stored schema comes from the Parquet footers (no data is read to check it). Extra stored
    columns are dropped; the declared columns are returned in declared order.
    """
    declared = schema if schema is not None else schemas.INPUTS[name]
    df = spark.read.parquet(table_path(location, name))
    check_schema(df.schema, declared, name)
    return df.select(*declared.fieldNames())


@dataclass(frozen=True)
class Sources:
    """The input tables of one location, read lazily with declared schemas."""

    spark: SparkSession
    location: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location, name)

    @property
    def staff(self) -> DataFrame:
        return self.table("staff")

    @property
    def claims(self) -> DataFrame:
        return self.table("claims")

    @property
    def contracts(self) -> DataFrame:
        return self.table("contracts")

    @property
    def components(self) -> DataFrame:
        return self.table("components")

    @property
    def dashboard(self) -> DataFrame:
        return self.table("dashboard")

    @property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @property
    def medical_decisions(self) -> DataFrame:
        return self.table("medical_decisions")

    @property
    def workload_feed(self) -> DataFrame:
        return self.table("workload_feed")

    @property
    def procedure_log(self) -> DataFrame:
        return self.table("procedure_log")
