"""Entry point for ``python -m wattlake`` and ``spark-submit``."""

from wattlake.cli import main

main()
