"""CLI entry point. Run ``python -m tillworks --help`` for usage."""

import sys

from tillworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
