"""CLI entry point for ``python -m offerlens`` and ``spark-submit``."""

from offerlens.cli import main

if __name__ == "__main__":
    main()
