"""CLI entry point for `python -m entitylink` and `spark-submit entitylink/__main__.py`."""

import sys

from entitylink.cli import main

if __name__ == "__main__":
    sys.exit(main())
