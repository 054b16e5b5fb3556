"""Entry point for ``python -m adweave`` and ``spark-submit``."""

from adweave.cli import main

if __name__ == "__main__":
    main()
