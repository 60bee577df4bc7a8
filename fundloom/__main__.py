"""CLI entry point for `python -m fundloom` and `spark-submit`."""

from fundloom.cli import main

main()
