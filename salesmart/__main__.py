"""Entry point for ``python -m salesmart`` and ``spark-submit``."""

from salesmart.cli import main

main()
