"""Entry point for `python -m feedwarden` and `spark-submit`."""

import sys

from feedwarden.cli import main

if __name__ == "__main__":
    sys.exit(main())
