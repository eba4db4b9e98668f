"""Input tables, their fixed schemas, and the collector file formats."""

from energy_ledger.sources.tables import SCHEMAS, Tables, load_table

__all__ = ["SCHEMAS", "Tables", "load_table"]
