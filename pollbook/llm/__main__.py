"""Run a corpus operator: ``python -m pollbook.llm OPERATOR ...``."""

from pollbook.llm.cli import main

if __name__ == "__main__":
    main()
