"""CLI entry point for ``python -m shelfstats`` and ``spark-submit``."""

from shelfstats.cli import main

if __name__ == "__main__":
    main()
