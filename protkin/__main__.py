"""CLI entry point for ``python -m protkin`` and ``spark-submit protkin/__main__.py``."""

from protkin.cli import main

if __name__ == "__main__":
    main()
