"""CLI entry point for ``python -m tillroll`` and for passing this file to ``spark-submit``."""

from tillroll.cli import main

if __name__ == "__main__":
    main()
