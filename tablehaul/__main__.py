"""Entry point for ``python -m tablehaul`` and ``spark-submit``."""

import sys

from tablehaul.cli import main

if __name__ == "__main__":
    sys.exit(main())
