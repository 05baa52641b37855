"""Entry point for ``python -m plantkpi`` and spark-submit."""

from plantkpi.cli import main

main()
