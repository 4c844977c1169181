"""CLI entry point for ``python -m tillbook`` and ``spark-submit``."""

from tillbook.cli import main

raise SystemExit(main())
