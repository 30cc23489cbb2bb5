"""CLI entry point: run `python -m martwright` or pass this file to `spark-submit`."""

import sys

from martwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
