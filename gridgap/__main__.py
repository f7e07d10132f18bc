"""Entry point for ``python -m gridgap`` and ``spark-submit``."""

from gridgap.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
