"""Entry point for the corpus CLI. Run with ``python -m offerlens.llm`` or pass this script to ``spark-submit``."""

from offerlens.llm.cli import main

if __name__ == "__main__":
    main()
