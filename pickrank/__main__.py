"""CLI entry point for `python -m pickrank` and `spark-submit`."""

import sys

from pickrank.cli import main

if __name__ == "__main__":
    sys.exit(main())
