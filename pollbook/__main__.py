"""Entry point for ``python -m pollbook`` and ``spark-submit``."""

from pollbook.cli import main

if __name__ == "__main__":
    main()
