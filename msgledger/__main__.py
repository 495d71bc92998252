"""CLI entry point for ``python -m msgledger`` and ``spark-submit``."""

import sys

from msgledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
