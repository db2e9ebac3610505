"""CLI entry point for ``python -m earlyrisk`` and ``spark-submit``."""

from earlyrisk.cli import main

if __name__ == "__main__":
    main()
