"""Entry point for ``python -m sitevec``."""

from sitevec.cli import main

if __name__ == "__main__":
    main()
