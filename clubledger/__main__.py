"""Entry point for ``python -m clubledger`` and ``spark-submit``."""

from clubledger.cli import main

if __name__ == "__main__":
    main()
