"""CLI entry point. Run ``python -m gasboard`` or pass this file to ``spark-submit``."""

from gasboard.cli import main

if __name__ == "__main__":
    main()
