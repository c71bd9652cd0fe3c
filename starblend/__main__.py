"""Entry point for `python -m starblend` and `spark-submit`."""

import sys

from starblend.cli import main

if __name__ == "__main__":
    sys.exit(main())
