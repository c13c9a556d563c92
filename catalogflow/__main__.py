"""CLI entry point for `python -m catalogflow` and spark-submit."""

from catalogflow.cli import main

if __name__ == "__main__":
    main()
