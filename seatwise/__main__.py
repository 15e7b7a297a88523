"""Entry point for ``python -m seatwise`` and ``spark-submit``."""

from seatwise.cli import main

raise SystemExit(main())
