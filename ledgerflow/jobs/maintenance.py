"""Table compaction and retention, to keep reads fast and storage bounded."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from ledgerflow.schemas import BALANCES, BALANCES_WITH_LINEAGE, Table
from ledgerflow.sources.warehouse import Warehouse

ROWS_PER_FILE = 5_000_000


@dataclass(frozen=True)
class MaintenanceResult:
    """The number of rows rewritten, and the expired folders that contain files from other runs."""

    rows_rewritten: int
    left_to_delete: list[str]


def maintain_table(
    warehouse: Warehouse,
    table_def: Table,
    retention: timedelta,
    rows_per_file: int = ROWS_PER_FILE,
) -> MaintenanceResult:
    """Compact a table's change sets and small files, and vacuum superseded files.

    The data is unchanged. Only date partitions with more files than their row count requires are
    rewritten, so a second run rewrites nothing.
    """
    table = warehouse.table(
        BALANCES_WITH_LINEAGE if table_def == BALANCES else table_def
    )
    with warehouse.audit.run(f"maintain_{table_def.name}") as run:
        run.rows = table.merge_files(rows_per_file)
        remaining_folders = [str(folder) for folder in table.expire(retention)]
        run.note = f"{len(remaining_folders)} expired folders hold files of other runs"
    return MaintenanceResult(run.rows, remaining_folders)
