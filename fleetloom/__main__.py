"""Entry point for ``python -m fleetloom`` and ``spark-submit``."""

import sys

from fleetloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
