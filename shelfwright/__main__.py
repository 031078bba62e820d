"""Entry point for ``python -m`` and ``spark-submit``."""

from shelfwright.cli import main

if __name__ == "__main__":
    main()
