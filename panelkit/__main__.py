"""``python -m panelkit``: run a job or stream from the command line."""

from panelkit.cli import main

main()
