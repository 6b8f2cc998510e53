"""CLI entry point for ``python -m gatelag`` and ``spark-submit gatelag/__main__.py``."""

from gatelag.cli import main

if __name__ == "__main__":
    main()
