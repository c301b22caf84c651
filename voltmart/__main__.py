"""CLI entry point for ``python -m voltmart`` and ``spark-submit``."""

from voltmart.cli import main

if __name__ == "__main__":
    main()
