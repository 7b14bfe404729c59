"""CLI entry point. Run ``python -m bankflow`` or pass this file to ``spark-submit``."""

from bankflow.cli import main

if __name__ == "__main__":
    main()
