"""CLI entry point for `python -m ludolake` and spark-submit."""

from ludolake.cli import main

main()
