"""Entry point for ``python -m crankwatch`` and ``spark-submit``."""

from crankwatch.cli import main

main()
