"""CLI entry point. Run ``python -m veiljoin``, or pass this file to ``spark-submit``."""

import sys

from veiljoin.cli import main

if __name__ == "__main__":
    sys.exit(main())
