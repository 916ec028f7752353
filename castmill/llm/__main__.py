"""Entry point for running a corpus operator with ``python -m castmill.llm`` or ``spark-submit``."""

from castmill.llm.cli import main

if __name__ == "__main__":
    main()
