"""Helpers for writing streaming input and simulating interrupted queries."""

from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq

from tests import fleet


def append_table_file(data_dir: str, table: str, name: str, rows: list[dict]) -> Path:
    """Add a file to a table atomically by renaming a hidden file, so a running stream never reads a partial write."""
    temp_path = Path(data_dir, f"{table}.parquet", f"_{name}")
    pq.write_table(fleet.make_arrow_table(table, rows), temp_path)
    return temp_path.rename(temp_path.with_name(f"delivery {name}.parquet"))


def delete_last_commit(output: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch's writes but before its commit."""
    commits_dir = output / "checkpoint/commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def minutes_since_start(timestamps: pd.Series) -> list[float]:
    return list((timestamps - fleet.START.replace(tzinfo=None)).dt.total_seconds() / 60)
