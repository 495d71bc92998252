"""Corpus CLI entry point for ``python -m msgledger.llm`` and ``spark-submit``."""

import sys

from msgledger.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
