"""CLI entry point: ``python -m samplelake`` or ``spark-submit samplelake/__main__.py``."""

from samplelake.cli import main

main()
