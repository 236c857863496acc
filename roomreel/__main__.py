"""CLI entry point for `python -m roomreel` and spark-submit."""

import sys

from roomreel.cli import main

if __name__ == "__main__":
    sys.exit(main())
