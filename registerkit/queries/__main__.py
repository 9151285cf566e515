"""Entry point for ``python -m registerkit.queries``."""

from registerkit.queries.catalogue import main

main()
