"""CLI entry point for ``python -m milepost`` and ``spark-submit``."""

from milepost.cli import main

if __name__ == "__main__":
    main()
