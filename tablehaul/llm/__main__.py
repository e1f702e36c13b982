"""Entry point for ``python -m tablehaul.llm`` and ``spark-submit``."""

import sys

from tablehaul.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
