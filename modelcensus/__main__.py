"""CLI entry point for ``python -m modelcensus`` and ``spark-submit``."""

from modelcensus.cli import main

if __name__ == "__main__":
    main()
