"""CLI entry point. Run ``python -m workferry`` or pass this file to ``spark-submit``."""

from workferry.cli import main

if __name__ == "__main__":
    main()
