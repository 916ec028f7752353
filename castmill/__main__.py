"""CLI entry point for ``python -m castmill`` and ``spark-submit``."""

from castmill.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
