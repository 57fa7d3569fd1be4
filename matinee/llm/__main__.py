"""Apply one corpus operator to a whole table of documents."""

from matinee.llm.command import run_command
from matinee.llm.queries import REPORTS

if __name__ == "__main__":
    run_command(__doc__, REPORTS)
