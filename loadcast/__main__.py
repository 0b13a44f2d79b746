"""CLI entry point for ``python -m loadcast`` and ``spark-submit``."""

from loadcast.cli import main

main()
