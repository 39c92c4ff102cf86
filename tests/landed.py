"""Where the landed test tables are, and DuckDB views over them."""

from __future__ import annotations

import os

LANDED_TABLES = (
    "trade_bronze",
    "fx_bronze",
    "production_bronze",
    "bulletin_bronze",
    "bulletin_cells",
    "landed_payloads",
    "markets",
)


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_for(source_dir: str):
    """A DuckDB connection with every landed table of ``source_dir`` as a view."""
    import duckdb

    con = duckdb.connect()
    for t in LANDED_TABLES:
        path = f"{source_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
