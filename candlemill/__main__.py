"""CLI entry point. Run `python -m candlemill`, or pass this file to spark-submit."""

from candlemill.cli import main

main()
