"""Entry point for ``python -m claimsieve`` and spark-submit."""

from claimsieve.cli import main

if __name__ == "__main__":
    main()
