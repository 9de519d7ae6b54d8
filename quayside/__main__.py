"""``python -m quayside settings.toml [step ...]``."""

from quayside.cli import main

main()
