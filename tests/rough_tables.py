"""Synthetic dirty versions of the sample tables, for robustness tests.

A third of each table's rows is skewed onto one key, nullable columns get nulls, doubles get NaN
and infinities, and tables that allow duplicates get more of them. Each row's mutations depend only
on its id, so duplicates stay identical. The rows are then shuffled into several files.
"""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from gleanmill.sources import SCHEMAS

NON_NULL_COLUMNS = {
    "account_changes": ["account_id", "op", "changed_at"],
    "activity_log": ["received_at"],
    "card_changes": ["record_id", "changed_at", "op"],
    "fx_rates": ["currency", "rate_date"],
    "match_reviews": ["record_id", "account_id", "queued_at"],
    "page_fetches": ["url"],
    "products": ["name"],
    "raw_records": ["feed", "fmt", "received_at"],
    "record_corrections": ["record_id", "submitted_at"],
}
SKEWED_COLUMNS = {
    "account_changes": ["account_id"],
    "account_extracts": ["id"],
    "accounts": ["postcode", "parent_id"],
    "activity_log": ["account_id"],
    "card_changes": ["record_id"],
    "contact_cards": ["postcode", "email"],
    "lineitem": ["l_orderkey", "l_partkey"],
    "order_docs": ["account_id"],
    "orders": ["o_custkey"],
    "page_fetches": ["url"],
    "readings": ["series"],
    "record_corrections": ["record_id"],
}
TABLES_WITH_DUPLICATES = (
    "account_changes activity_log card_changes events lineitem order_docs".split()
)


def _dirty_column_expr(table: str, id_column: str, column: str, data_type: str) -> str:
    bucket = f"hash({id_column} || '{column}') % 60"
    cases = []
    if column in SKEWED_COLUMNS.get(table, []):
        cases.append(
            f"WHEN {bucket} >= 40 THEN (SELECT quantile_disc({column}, 0.5) FROM source)"
        )
    if column not in (id_column, *NON_NULL_COLUMNS.get(table, [])):
        cases.append(f"WHEN {bucket} < 3 THEN NULL")
    if data_type == "DOUBLE":
        edge_values = ["nan", "inf", "-inf", "1e12", "-1.005"]
        cases += [
            f"WHEN {bucket} = {i} THEN '{value}'::DOUBLE"
            for i, value in enumerate(edge_values, 3)
        ]
    if data_type == "TIMESTAMP" and column != "received_at":
        cases.append(f"WHEN {bucket} < 12 THEN date_trunc('week', {column})")
    return f"CASE {' '.join(cases)} ELSE {column} END AS {column}" if cases else column


def _write_shuffled(table: pa.Table, output_dir: Path) -> None:
    output_dir.mkdir()
    permutation = np.random.default_rng(1).permutation(len(table))
    for file_index, row_indices in enumerate(np.array_split(permutation, 3)):
        pq.write_table(table.take(row_indices), output_dir / f"{file_index}.parquet")


def write_dirty_tables(source_dir: str, output_dir: Path) -> str:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            source = connection.read_parquet(f"{source_dir}/{table}.parquet")
            source.create_view("source")
            id_column = source.columns[0]
            column_exprs = [
                _dirty_column_expr(table, id_column, column, str(data_type))
                for column, data_type in zip(source.columns, source.types)
            ]
            duplicate_filter = (
                f"hash({id_column}) % 5 = 0"
                if table in TABLES_WITH_DUPLICATES
                else "false"
            )
            rows = connection.sql(
                f"FROM source UNION ALL FROM source WHERE {duplicate_filter}"
            )
            dirty_table = pa.table(rows.select(", ".join(column_exprs)))
            _write_shuffled(dirty_table, output_dir / f"{table}.parquet")
    return str(output_dir)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            source = connection.read_parquet(f"{source_dir}/{table}.parquet")
            source.limit(0).write_parquet(f"{output_dir}/{table}.parquet")
    return str(output_dir)
