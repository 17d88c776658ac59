"""CLI entry point for ``python -m tallymark`` or ``spark-submit tallymark/__main__.py``."""

import sys

from tallymark.cli import main

sys.exit(main())
