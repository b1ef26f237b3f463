"""Sources and sinks: declared schemas, table loading, chain-table files and catalog tables."""

from staychain.sources.cdm import Cdm, SchemaMismatch, load_cdm, read_cdm_table, table_row_counts
from staychain.sources.schemas import CDM_SCHEMAS, CHAIN_COLUMNS, CHAIN_TABLE_SCHEMA

__all__ = [
    "CDM_SCHEMAS",
    "CHAIN_COLUMNS",
    "CHAIN_TABLE_SCHEMA",
    "Cdm",
    "SchemaMismatch",
    "load_cdm",
    "read_cdm_table",
    "table_row_counts",
]
