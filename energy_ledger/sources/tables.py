"""Fixed schemas of the input tables and a loader for a folder of them.

Each input is read under an explicit schema rather than an inferred one, so
a job fails fast on a drifted file and Parquet can prune columns and push
filters down to the scan.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from energy_ledger.session import plan_by_row_size

_TYPES = {
    "string": StringType(),
    "double": DoubleType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "boolean": BooleanType(),
}


def schema_of(columns: str) -> StructType:
    """A nullable StructType from ``"name type, name type, ..."`` with simple type names."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    name: schema_of(columns)
    for name, columns in {
        # One row per power poll written by the collector.
        "power_readings": "ts timestamp, servername string, minconsumedwatts double, "
        "averageconsumedwatts double, maxconsumedwatts double, intervalinmin double",
        # Daily snapshot of hosts; watts is rated (nameplate) power.
        "server_inventory": "period date, clustername string, servername string, type string, "
        "datacenter string, locationname string, watts double",
        # Daily snapshot of VMs; servername is the VM's host.
        "vm_inventory": "period date, servername string, vm_name string, cpu_cores double",
        # Monthly average CPU % of a host or a VM (period is the month's first day).
        "cpu_utilisation": "period date, servername string, cpu_util double",
        # Metered MWh per data centre and day.
        "dc_meters": "period date, datacenter string, building_energy double, it_energy double",
        # tCO2e per MWh per country, location- and market-based.
        "emission_factors": "country string, loc_m double, mar_m double",
        # Candidate factors per country, method and tier.
        "factor_candidates": "country string, method string, tier string, factor double, "
        "source string, published date",
        # Landed inventory search pages; body is a JSON array of records.
        "inventory_pages": "term string, page_index int, body string",
        # Landed device lookups; body is a JSON array.
        "device_responses": "hostname string, body string",
        # Landed power-API responses.
        "poll_responses": "polled_at timestamp, hostname string, console_fqdn string, url string, "
        "status int, error string, body string",
        # One row per hardware item serving a physical host.
        "hardware_inventory": "hw_key bigint, servername string, manufacturer string, model string, "
        "max_watts double, serial_number string",
        # Part of a data centre's overheads that each server type bears.
        "overhead_fractions": "datacenter string, category string, fraction double",
        # Application or service instances on a host or VM.
        "app_instances": "instance_id bigint, app_name string, servername string, category string, "
        "environment string",
    }.items()
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Scan one input table from ``data_dir`` under its fixed schema."""
    plan_by_row_size(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the input tables of one folder, one attribute per table.

    Nothing is read until an attribute is used, and the result is a plain
    DataFrame scan, so column pruning and filter pushdown still apply to
    whatever the caller builds on top of it.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _load(self, name: str) -> DataFrame:
        return load_table(self.spark, name, self.data_dir)

    @cached_property
    def power_readings(self) -> DataFrame:
        return self._load("power_readings")

    @cached_property
    def server_inventory(self) -> DataFrame:
        return self._load("server_inventory")

    @cached_property
    def vm_inventory(self) -> DataFrame:
        return self._load("vm_inventory")

    @cached_property
    def cpu_utilisation(self) -> DataFrame:
        return self._load("cpu_utilisation")

    @cached_property
    def dc_meters(self) -> DataFrame:
        return self._load("dc_meters")

    @cached_property
    def emission_factors(self) -> DataFrame:
        return self._load("emission_factors")

    @cached_property
    def factor_candidates(self) -> DataFrame:
        return self._load("factor_candidates")

    @cached_property
    def overhead_fractions(self) -> DataFrame:
        return self._load("overhead_fractions")

    @cached_property
    def inventory_pages(self) -> DataFrame:
        return self._load("inventory_pages")

    @cached_property
    def device_responses(self) -> DataFrame:
        return self._load("device_responses")

    @cached_property
    def poll_responses(self) -> DataFrame:
        return self._load("poll_responses")

    @cached_property
    def hardware_inventory(self) -> DataFrame:
        return self._load("hardware_inventory")

    @cached_property
    def app_instances(self) -> DataFrame:
        return self._load("app_instances")
