"""CLI entry point for ``python -m trueup`` and ``spark-submit``."""

import sys

from trueup.cli import main

if __name__ == "__main__":
    sys.exit(main())
