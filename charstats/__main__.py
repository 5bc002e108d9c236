"""``python -m charstats JOB ...`` runs one of the end-to-end jobs (see :mod:`charstats.cli`)."""

from charstats.cli import main

main()
