"""Entry point for running the CLI with ``python -m tillhouse`` or ``spark-submit``."""

import sys

from tillhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
