"""Entry point for ``python -m followgraph`` and for spark-submit."""

import sys

from followgraph.cli import main

if __name__ == "__main__":
    sys.exit(main())
