"""Entry point for ``python -m timepoint`` and for spark-submit."""

from timepoint.cli import main

if __name__ == "__main__":
    main()
