"""CLI entry point. Run ``python -m hireledger``, or pass this file to ``spark-submit``."""

import sys

from hireledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
