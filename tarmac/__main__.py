"""``python -m tarmac <job> ...`` runs the command-line jobs of :mod:`tarmac.jobs`."""

from tarmac.jobs import main

main()
