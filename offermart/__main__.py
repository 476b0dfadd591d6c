"""CLI entry point for `python -m offermart` and `spark-submit`."""

from offermart.cli import main

raise SystemExit(main())
