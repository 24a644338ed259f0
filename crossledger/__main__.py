"""CLI entry point. Run ``python -m crossledger`` or pass this file to ``spark-submit``."""

from crossledger.cli import main

if __name__ == "__main__":
    main()
