"""CLI entry point for ``python -m annals`` and ``spark-submit``."""

import sys

from annals.cli import main

if __name__ == "__main__":
    sys.exit(main())
