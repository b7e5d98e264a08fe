"""CLI entry point for `python -m kerbledger` and spark-submit."""

from kerbledger.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
