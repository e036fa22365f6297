"""``python -m kinetrace.llm <job> ...`` runs one corpus job."""

from kinetrace.cli import main
from kinetrace.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
