"""Entry point for ``python -m storepulse`` and ``spark-submit``."""

from storepulse.cli import main

if __name__ == "__main__":
    main()
