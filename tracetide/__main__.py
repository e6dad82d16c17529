"""Entry point for ``python -m tracetide`` and spark-submit."""

from tracetide.cli import main

if __name__ == "__main__":
    main()
