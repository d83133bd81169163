"""Entry point for ``python -m acquaint`` and ``spark-submit``."""

from acquaint.cli import main

if __name__ == "__main__":
    main()
