"""CLI entry point for ``python -m txlake`` and ``spark-submit``."""

import sys

from txlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
