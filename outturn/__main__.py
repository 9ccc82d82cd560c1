"""Entry point for `python -m outturn` and spark-submit."""

import sys

from outturn.cli import main

if __name__ == "__main__":
    sys.exit(main())
