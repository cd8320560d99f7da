"""CLI entry point for ``python -m platewear`` and ``spark-submit``."""

from platewear.cli import main

main()
