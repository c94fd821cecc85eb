"""Reading statements and lookups, loading raw tables and writing outputs."""

from spark_ledger.sources.tables import LedgerInputs, read_inputs, read_table

__all__ = ["LedgerInputs", "read_inputs", "read_table"]
