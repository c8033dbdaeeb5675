"""CLI entry point for `python -m galeray` and `spark-submit`."""

import sys

from galeray.cli import main

if __name__ == "__main__":
    sys.exit(main())
