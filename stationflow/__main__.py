"""CLI entry point for ``python -m stationflow`` and ``spark-submit``."""

import sys

from stationflow.cli import main

sys.exit(main())
