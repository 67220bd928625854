"""CLI entry point: ``python -m ledgerflow`` or ``spark-submit ledgerflow/__main__.py``."""

from ledgerflow.cli import main

main()
